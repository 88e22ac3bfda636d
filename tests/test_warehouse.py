"""Tests for warehouse commits, change sets and compaction."""

from functools import partial

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, utc_datetime, create_df, to_tuples
from tillhouse.operators import merge
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import MAX_CHANGE_SETS, Edits, StoredTable, Warehouse

KEY_VALUE_SCHEMA = "id BIGINT, value STRING"
TIMESTAMPED_SCHEMA = f"{KEY_VALUE_SCHEMA}, inserted_at TIMESTAMP, updated_at TIMESTAMP"
T1 = utc_datetime("2025-01-01")
T2 = utc_datetime("2025-01-02")
T3 = utc_datetime("2025-01-03")


@pytest.fixture
def warehouse(spark, tmp_path):
    tables = {
        "keyed": StoredTable(KEY_VALUE_SCHEMA, key="id"),
        "grouped": StoredTable(KEY_VALUE_SCHEMA, key="id", unique_key=False),
        "stamped": StoredTable(TIMESTAMPED_SCHEMA, key="id"),
    }
    return Warehouse.create(spark, str(tmp_path), tables)


def changes(spark, rows, schema=KEY_VALUE_SCHEMA):
    return create_df(spark, f"{schema}, {merge.CHANGE_METADATA_SCHEMA}", rows)


def test_opening_missing_warehouse_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="missing"):
        Warehouse(spark, "")
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "nothing"))


def test_creating_existing_warehouse_raises(spark, warehouse):
    with pytest.raises(FileExistsError):
        Warehouse.create(spark, warehouse.root, {})


def test_new_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read("keyed").dtypes == [("id", "bigint"), ("value", "string")]
    assert warehouse.read("keyed").isEmpty()


def test_reads_have_snapshot_isolation(spark, warehouse):
    warehouse.commit(
        Edits(replace={"keyed": create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")])})
    )
    snapshot_df = warehouse.read("keyed")
    warehouse.commit(
        Edits(replace={"keyed": create_df(spark, KEY_VALUE_SCHEMA, [(1, "new")])})
    )
    assert to_tuples(snapshot_df) == [(1, "old")]
    assert to_tuples(Warehouse(spark, warehouse.root).read("keyed")) == [(1, "new")]


def test_commit_is_atomic_on_write_failure(spark, warehouse):
    failing_df = spark.range(1).selectExpr(
        "id", "STRING(raise_error('disk full')) AS value"
    )
    edits = Edits(
        replace={
            "keyed": create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]),
            "grouped": failing_df,
        }
    )
    edits.progress["job"] = 1
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.commit(edits)
    for reader in (warehouse, Warehouse(spark, warehouse.root)):
        assert reader.read("keyed").isEmpty()
        assert reader.progress == {}


def test_stale_writer_is_rejected_until_refreshed(spark, warehouse):
    Warehouse(spark, warehouse.root).commit(Edits(progress={"other": 1}))
    with pytest.raises(FileExistsError):
        warehouse.commit(Edits(progress={"mine": 1}))
    warehouse.refresh()
    warehouse.commit(Edits(progress={"mine": 1}))
    assert warehouse.progress == {"other": 1, "mine": 1}


def test_concurrent_jobs_do_not_lose_commits(spark, warehouse):
    def append_to(table_name: str):
        folder = warehouse.write(
            table_name, create_df(spark, KEY_VALUE_SCHEMA, [(1, table_name)])
        )
        for batch_id in range(10):
            warehouse.commit(
                Edits(append={table_name: folder}, progress={table_name: batch_id})
            )

    run_concurrently(
        spark, {name: partial(append_to, name) for name in ("keyed", "grouped")}
    )
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.progress == {"keyed": 9, "grouped": 9}
    assert [len(reopened.tables[name].folders) for name in reopened.progress] == [
        10,
        10,
    ]


def test_unused_folders_lists_superseded_and_uncommitted_writes(spark, warehouse):
    df = create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    superseded, uncommitted = (warehouse.write("keyed", df) for _ in range(2))
    current = warehouse.write(
        "keyed", df.selectExpr("*", "1 AS part"), partition_by=["part"]
    )
    for folder in (superseded, f"{current}/part=1"):
        warehouse.commit(Edits(replace={"keyed": folder}))
    assert sorted(warehouse.unused_folders()) == sorted([superseded, uncommitted])


def test_change_sets_read_the_same_before_and_after_compaction(spark, warehouse):
    base_rows = {
        "keyed": [(1, "a"), (2, "b")],
        "grouped": [(1, "a"), (1, "a"), (2, "b"), (3, "c")],
    }
    warehouse.commit(
        Edits(
            replace={
                name: create_df(spark, KEY_VALUE_SCHEMA, rows)
                for name, rows in base_rows.items()
            }
        )
    )
    first_batch_df = changes(
        spark, [(2, "x", [1, 9]), (3, "y", [1, 9]), (4, "z", [1, 9])]
    )
    warehouse.commit(Edits(merge={"keyed": first_batch_df, "grouped": first_batch_df}))
    second_batch = {
        "keyed": [(2, None, [2, 10]), (2, "earlier", [2, 9])],
        "grouped": [(2, None, [2], True), (3, "w", [2]), (3, "w", [2])],
    }
    warehouse.commit(
        Edits(merge={name: changes(spark, rows) for name, rows in second_batch.items()})
    )
    for _ in range(2):
        assert_same_rows(
            warehouse.read("keyed"), [(1, "a"), (2, None), (3, "y"), (4, "z")]
        )
        assert_same_rows(
            warehouse.read("grouped"), [(1, "a"), (3, "w")] * 2 + [(4, "z")]
        )
        warehouse.compact(["keyed", "grouped"])
    assert warehouse.version == 4


def test_upsert_preserves_inserted_at(spark):
    target_df = create_df(
        spark, TIMESTAMPED_SCHEMA, [(1, "a", T1, T1), (2, "b", T1, T1)]
    )
    batch = [(2, None, None, T2, [2]), (3, "c", None, T2, [2]), (3, "d", None, T3, [3])]
    assert_same_rows(
        merge.upsert(target_df, changes(spark, batch, TIMESTAMPED_SCHEMA)),
        [(1, "a", T1, T1), (2, None, T1, T2), (3, "d", T2, T3)],
    )


def test_compaction_limits_change_set_count(spark, warehouse):
    folder = warehouse.write("keyed", changes(spark, [(1, "a", [1])]))
    for _ in range(MAX_CHANGE_SETS + 2):
        warehouse.commit(Edits(merge={"keyed": folder}))
        warehouse.compact_when_due(warehouse.tables)
    assert len(warehouse.tables["keyed"].changes) == 1
    assert to_tuples(warehouse.read("keyed")) == [(1, "a")]
