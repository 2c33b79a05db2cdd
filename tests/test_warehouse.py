"""Warehouse loads are atomic, and committed data persists independently of the catalog."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from chalkline.session import get_shared_folder
from chalkline.sources.keyed import KeyedTable
from tests.support.faults import stopped_at_load


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_write_leaves_all_tables_unchanged(spark, open_warehouse):
    warehouse = open_warehouse()
    warehouse.load(
        append={"raw.log": spark.range(2)}, replace={"fact.latest": spark.range(1)}
    )
    failing_df = spark.range(1).select(
        raise_error(lit("no room")).cast("long").alias("id")
    )
    with pytest.raises(Exception, match="no room"):
        warehouse.load(
            append={"raw.log": spark.range(2, 4)}, replace={"fact.latest": failing_df}
        )

    for warehouse_instance in (warehouse, open_warehouse()):
        assert ids(warehouse_instance.read("raw.log")) == [0, 1]
        assert ids(warehouse_instance.read("fact.latest")) == [0]


@pytest.mark.parametrize("marked", [False, True])
def test_retry_with_same_load_id_is_idempotent(spark, open_warehouse, marked):
    with stopped_at_load(1, marked):
        open_warehouse().load("monday", append={"raw.log": spark.range(2)})
    warehouse = open_warehouse()
    warehouse.load("monday", append={"raw.log": spark.range(2)})
    warehouse.load("tuesday", append={"raw.log": spark.range(1)})

    assert ids(spark.table(warehouse.catalog.name("raw.log"))) == [0, 0, 1]
    assert ids(warehouse.read_load("raw.log", "tuesday")) == [0]
    assert len(warehouse.unused_folders()) == (0 if marked else 1)


def test_reads_are_isolated_from_later_loads(spark, warehouse):
    warehouse.load(
        append={"raw.log": spark.range(1)}, replace={"fact.latest": spark.range(1)}
    )
    snapshots = [warehouse.read("raw.log"), warehouse.read("fact.latest")]
    warehouse.load(
        append={"raw.log": spark.range(5, 6)},
        replace={"fact.latest": spark.range(5, 6)},
    )

    assert [ids(df) for df in snapshots] == [[0], [0]]
    assert [ids(warehouse.read(table)) for table in ("raw.log", "fact.latest")] == [
        [0, 5],
        [5],
    ]


def test_replace_allows_schema_change(spark, warehouse):
    warehouse.replace("fact.latest", spark.range(1))
    assert (
        warehouse.replace("fact.latest", spark.range(1).withColumn("note", lit("new")))
        .first()
        .note
        == "new"
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.load(append={"raw.log": spark.range(1)})
    with pytest.raises(ValueError, match="raw.log"):
        warehouse.load(
            append={"raw.log": spark.range(1).select(lit("text").alias("id"))}
        )
    assert ids(warehouse.read("raw.log")) == [0]


def test_catalog_refuses_to_repoint_managed_table(spark, warehouse):
    warehouse.replace("fact.latest", spark.range(1))
    spark.range(3).write.saveAsTable(warehouse.catalog.name("fact.theirs"))
    with pytest.raises(ValueError, match="does not belong"):
        warehouse.catalog.point_at(
            "fact.theirs", spark.range(1).toDF("other").schema, warehouse.root
        )
    assert ids(warehouse.read("fact.theirs")) == [0, 1, 2]


def test_rejects_path_traversal_in_load_id(warehouse):
    with pytest.raises(ValueError, match="load id"):
        warehouse.load("../elsewhere")


def test_upsert_replaces_all_matching_rows_before_and_after_compaction(
    spark, open_warehouse
):
    batches = [
        [(1, "a"), (2, "b"), (None, "c")],
        [(1, "d"), (1, "e")],
        [(None, "f"), (3, "g")],
        [(1, "h")],
    ]
    expected = []
    for batch in batches:
        table = KeyedTable(open_warehouse(), "staging.notes", ["key"], fold_after=2)
        table.upsert(spark.createDataFrame(batch, "key int, note string"))
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert (
            sorted(
                table.warehouse.read("staging.notes").collect(),
                key=lambda row: row.note,
            )
            == expected
        )


def test_upsert_committed_before_crash_is_visible_after_reopen(spark, open_warehouse):
    table = KeyedTable(open_warehouse(), "staging.numbers", ["id"])
    table.upsert(spark.range(1))
    with stopped_at_load(1, marked=True):
        table.upsert(spark.range(2))
    reopened = KeyedTable(open_warehouse(), "staging.numbers", ["id"])
    assert ids(reopened.warehouse.read("staging.numbers")) == [0, 1]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/x/"}
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
