from __future__ import annotations

from pyspark.sql import DataFrameWriter

from basketcast.ingest.tables import write_adjusted_transactions
from basketcast.labels.purchases import snapshot_labels


def test_snapshot_labels_are_written_without_sort(
    spark, odd_dir, warehouse, monkeypatch
):
    snapshot_labels(spark, odd_dir, warehouse)
    table = warehouse.qualified("snapshot_labels")
    plans = []
    original_save = DataFrameWriter.save

    def capture_plan_and_save(writer, *args, **options):
        plans.append(
            spark.sql(f"EXPLAIN INSERT INTO {table} SELECT * FROM {table}").first()[0]
        )
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    labels_df = snapshot_labels(spark, odd_dir, warehouse)
    assert "WriteFiles" in plans[0]
    assert "Sort" not in plans[0]
    assert labels_df.select("as_of").distinct().count() == 30


def test_loaded_transactions_are_adjusted_without_second_sort(
    odd, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(warehouse, "replace", lambda table, rows: rows)
    write_adjusted_transactions(warehouse, odd.transactions).explain()
    assert "Sort" not in capsys.readouterr().out
