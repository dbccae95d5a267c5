from __future__ import annotations

import pyarrow.parquet as pq

from basketcast.ingest import tables
from tests import samples
from tests.samples import on


def test_large_row_group_is_sorted_across_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MOST_SORTED_LINES", 100)
    raw = samples.create_raw_tables(
        spark, tmp_path, [samples.line(day) for day in range(400, 0, -1)]
    )
    stored_df = tables.transactions_adj(spark, raw.folder)
    days_by_file = sorted(
        pq.read_table(path)["day"].to_pylist() for path in stored_df.inputFiles()
    )
    assert max(map(len, days_by_file)) <= 100
    assert [day for days in days_by_file for day in days] == [
        on(day) for day in range(1, 401)
    ]
