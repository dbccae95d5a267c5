"""Tests for table, partition and upsert durability across reruns, failures and sessions."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketcast.config import Settings
from basketcast.functions.literals import create_literal_df
from basketcast.session import default_options
from basketcast.sources.day_tables import DayLog
from basketcast.sources.scratch import materialize
from basketcast.sources.tables import BatchTable, KeyedTable, SnapshotTable
from basketcast.sources.warehouse import Warehouse
from tests.samples import reopen_in_new_session, on


def create_snapshot_df(spark, *rows):
    dated_rows = [(key, value, on(day)) for key, value, day in rows]
    return create_literal_df(spark, dated_rows, key="int", value="string", as_of="date")


def create_keyed_df(spark, *rows):
    return create_literal_df(spark, rows, key="int", value="string")


def values(df) -> list[str]:
    return sorted(row.value for row in df.collect())


@pytest.mark.parametrize("name", ["", "Shop", "a.b", "../up", "x; DROP TABLE y"])
def test_rejects_invalid_database_names(name):
    with pytest.raises(ValueError, match="not a plain name"):
        Settings("/data", name)


def test_replace_overwrites_schema(spark, warehouse):
    warehouse.replace("things", spark.range(3))
    warehouse.replace("things", create_keyed_df(spark, (1, "new")), partition_by="key")
    stored_df = reopen_in_new_session(warehouse).read("things")
    assert [row.asDict() for row in stored_df.collect()] == [{"key": 1, "value": "new"}]


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace("things", create_keyed_df(spark, (1, "old")))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(
            "things", spark.range(3).select(F.raise_error("stopped").cast("int"))
        )
    assert values(warehouse.read("things")) == ["old"]
    assert values(reopen_in_new_session(warehouse).read("things")) == ["old"]


def test_replace_can_read_from_target_table(spark, warehouse):
    warehouse.replace("things", create_keyed_df(spark, (1, "old")))
    warehouse.replace(
        "things", warehouse.read("things").withColumn("value", F.upper("value"))
    )
    assert values(spark.table(warehouse.qualified("things"))) == ["OLD"]


def test_file_format_depends_on_wide_flag_not_column_count(spark, warehouse):
    wide_df = spark.range(1).selectExpr(*(f"id AS c{i}" for i in range(120)))
    assert warehouse.replace("broad", wide_df).inputFiles()[0].endswith(".parquet")
    assert (
        warehouse.replace("slim", spark.range(1), wide=True)
        .inputFiles()[0]
        .endswith(".orc")
    )


def test_new_session_lists_reads_and_drops_all_table_types(spark, warehouse):
    df = create_snapshot_df(spark, (1, "a", 1))
    warehouse.replace("whole", df)
    SnapshotTable(warehouse, "daily").overwrite(df, [on(1)])
    KeyedTable(warehouse, "current", ["key"]).upsert(df, 0)
    DayLog(warehouse, "log", "as_of").append(df, [on(1)], 0)

    warehouse = reopen_in_new_session(warehouse)
    assert warehouse.table_names() == [
        "current",
        "current_batches",
        "daily",
        "log",
        "whole",
    ]
    for table in ("whole", "daily", "current", "log"):
        assert values(warehouse.read(table)) == ["a"]
        warehouse.drop(table)
    assert (
        warehouse.table_names() == reopen_in_new_session(warehouse).table_names() == []
    )


def test_day_log_preserves_null_days_and_overwrites_replayed_batch(spark, warehouse):
    log = DayLog(warehouse, "log")
    batches = [
        (0, {on(1): "a"}),
        (1, {None: "first try"}),
        (1, {None: "b", on(1): "c"}),
        (2, {}),
    ]
    for batch_id, rows in batches:
        log.append(
            create_literal_df(spark, [*rows.items()], day="date", value="string"),
            rows,
            batch_id,
        )
    assert values(log.read()) == values(warehouse.read("log")) == ["a", "b", "c"]
    assert (
        values(warehouse.read("log").filter("day IS NULL"))
        == values(log.read([None]))
        == ["b"]
    )
    assert values(log.before(1, [on(1), None])) == ["a"]
    assert values(log.read([])) == values(log.read([on(2)])) == []

    warehouse.drop("log")
    log.append(
        create_literal_df(spark, [(on(2), "d")], day="date", value="string"), [on(2)], 0
    )
    assert values(log.read()) == values(warehouse.read("log")) == ["d"]


def test_drop_removes_table_and_is_idempotent(spark, warehouse):
    warehouse.replace("things", spark.range(3))
    warehouse.drop("things")
    warehouse.drop("things")
    assert warehouse.table_names() == []
    with pytest.raises(LookupError):
        warehouse.read("things")


def test_reset_drops_tables_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the library's")
    warehouse = Warehouse(spark, Settings(str(tmp_path), "to_reset"))
    warehouse.replace("things", spark.range(3))
    warehouse.reset()
    assert warehouse.table_names() == []
    assert reopen_in_new_session(warehouse).layout("things") is None
    assert (tmp_path / "notes.txt").exists()


def test_rejects_database_with_conflicting_storage_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="another storage folder"):
        Warehouse(spark, Settings(str(tmp_path), warehouse.settings.database))


def test_unqualified_table_names_resolve_in_current_database(spark, warehouse):
    warehouse.replace("things", spark.range(3))
    session = spark.newSession()
    Warehouse(session, warehouse.settings).use()
    assert session.sql("SELECT * FROM things").count() == 3


def test_overwrite_preserves_other_partitions(spark, warehouse):
    table = SnapshotTable(warehouse, "daily")
    table.overwrite(
        create_snapshot_df(spark, (1, "a", 1), (1, "b", 2), (1, "c", 3)),
        [on(1), on(2), on(3)],
    )
    table.overwrite(create_snapshot_df(spark, (2, "d", 2)), [on(2), on(3), on(4)])
    assert table.finished() == [on(1), on(2), on(3), on(4)]
    assert (
        values(table.read())
        == values(spark.table(warehouse.qualified("daily")))
        == ["a", "d"]
    )
    assert values(table.read([on(3), on(4)])) == []


def test_incomplete_partition_is_never_read(spark, warehouse):
    table = SnapshotTable(warehouse, "daily")
    table.overwrite(create_snapshot_df(spark, (1, "whole", 1)), [on(1)])
    create_keyed_df(spark, (1, "half")).write.parquet(
        f"{warehouse.path('daily')}/as_of={on(2)}"
    )
    assert (
        values(table.read())
        == values(reopen_in_new_session(warehouse).read("daily"))
        == ["whole"]
    )
    with pytest.raises(LookupError, match="not complete"):
        table.read([on(2)])
    table.overwrite(create_snapshot_df(spark), [on(2)])
    assert values(table.read()) == ["whole"]


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    table = SnapshotTable(warehouse, "daily")
    table.overwrite(create_snapshot_df(spark, (1, "old", 1)), [on(1)])
    new_df = materialize(create_snapshot_df(spark, (1, "new", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(
            new_df.withColumn("key", F.raise_error("stopped").cast("int")), [on(1)]
        )
    assert values(table.read()) == ["old"]


def test_rejects_schema_mismatch_until_table_is_dropped(spark, warehouse):
    table = SnapshotTable(warehouse, "daily")
    table.overwrite(create_snapshot_df(spark, (1, "old", 1)), [on(1)])
    missing_column_df = create_snapshot_df(spark, (1, "new", 2)).drop("key")
    with pytest.raises(ValueError, match="other columns"):
        table.overwrite(missing_column_df, [on(2)])
    warehouse.drop("daily")
    table.overwrite(missing_column_df, [on(2)])
    assert values(table.read()) == ["new"]


def test_snapshot_upsert_preserves_unmatched_keys(spark, warehouse):
    table = SnapshotTable(warehouse, "daily")
    table.overwrite(
        create_snapshot_df(spark, (1, "a", 1), (1, "b", 2), (2, "c", 2)), [on(1), on(2)]
    )
    table.upsert(
        create_snapshot_df(spark, (1, "d", 2), (1, "e", 3)), ["key"], [on(2), on(3)]
    )
    assert values(table.read()) == ["a", "c", "d", "e"]


def test_batch_table_overwrites_replayed_batch(spark, warehouse):
    table = BatchTable(warehouse, "log")
    for batch_id, value in [(0, "a"), (1, "first try"), (1, "b")]:
        table.append(create_keyed_df(spark, (1, value)), batch_id)
    assert values(table.rows()) == ["a", "b"]
    assert values(table.before(1)) == ["a"]
    assert table.before(0) is None


def test_keyed_table_keeps_latest_row_per_key(spark, warehouse):
    table = KeyedTable(warehouse, "current", ["key"], merge_every=2)
    expected = {}
    for batch_id, rows in enumerate(
        [{1: "a", None: "b"}, {2: "c"}, {None: "d"}, {}, {1: "e"}]
    ):
        table.upsert(create_keyed_df(spark, *rows.items()), batch_id)
        expected |= rows
        assert values(table.read()) == sorted(expected.values())
    assert values(table.before(4)) == ["a", "c", "d"]
    assert values(spark.table(warehouse.qualified("current"))) == ["c", "d", "e"]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_default_options_respect_session_config_and_revert_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configured_key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(configured_key)
    with default_options(spark, {unset_key: "5", configured_key: "99"}):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == (
            "5",
            original,
        )
    assert (spark.conf.get(unset_key, None), spark.conf.get(configured_key)) == (
        None,
        original,
    )
