from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from tests.support import add_parquet_file, assert_same_rows, settings, collect_tuples
from vitalpanel.sources import folders
from vitalpanel.sources.incremental import AppendTable, UpsertTable
from vitalpanel.sources.inputs import LIFE_PANEL
from vitalpanel.sources.literals import create_literal_df
from vitalpanel.sources.warehouse import Warehouse


def must_not_run():
    raise AssertionError("a finished step was done again")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = folders.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_fingerprint_changes_only_when_files_change(spark, data_dir):
    add_parquet_file(data_dir, LIFE_PANEL, [{"row_id": 1}])
    initial_fingerprint = folders.fingerprint(spark, LIFE_PANEL.path(data_dir))
    assert folders.fingerprint(spark, LIFE_PANEL.path(data_dir)) == initial_fingerprint
    add_parquet_file(data_dir, LIFE_PANEL, [{"row_id": 2}])
    assert folders.fingerprint(spark, LIFE_PANEL.path(data_dir)) != initial_fingerprint


def test_table_can_be_overwritten_from_its_previous_version(spark, output_dir):
    table = Warehouse(spark, output_dir).table("numbers")
    original_df = table.ensure("one", lambda: spark.range(4))
    table.ensure("two", lambda: original_df.filter("id > 1"))
    assert table.ensure("two", must_not_run).count() == 2
    assert spark.table(table.name).count() == 2
    assert original_df.count() == 4
    table.ensure("three", lambda: original_df.selectExpr("string(id) AS id"))
    assert spark.table(table.name).dtypes == [("id", "string")]


def test_interrupted_or_rejected_write_preserves_previous_version(
    spark, output_dir, stop_at_commit
):
    table = Warehouse(spark, output_dir).table("numbers")
    table.ensure("old", lambda: spark.range(1))
    with stop_at_commit("numbers"):
        table.ensure("new", lambda: spark.range(2))
    with pytest.raises(ZeroDivisionError):
        table.ensure("new", lambda: spark.range(3), check=lambda df: 1 / 0)
    assert (table.tag, table.read().count(), spark.table(table.name).count()) == (
        "old",
        1,
        1,
    )
    assert table.ensure("new", lambda: spark.range(4)).count() == 4


def test_stage_does_not_overwrite_existing_managed_table(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    spark.range(5).write.saveAsTable(f"{warehouse.database}.theirs")
    with pytest.raises(ValueError, match="managed table"):
        warehouse.stage("theirs", "id bigint", spark.range(1))
    assert spark.table(f"{warehouse.database}.theirs").count() == 5


def test_stage_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), "staging_test")
    for _ in range(2):
        warehouse.stage("staged", "id decimal(18,0)", spark.range(2))
    assert sorted(collect_tuples(spark.table("staging_test.staged"))) == [
        (Decimal(0),),
        (Decimal(1),),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_stage_raises_on_overflow_instead_of_writing_null(spark, output_dir, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="100 does not fit id:decimal"):
            Warehouse(spark, output_dir).stage(
                "staged", "id decimal(2,0)", spark.range(101)
            )


def test_append_table_compacts_parts_and_recovers_from_interruption(
    spark, output_dir, stop_at_commit
):
    table = AppendTable(spark, f"{output_dir}/rows", spark.range(0).schema, max_parts=3)
    for batch_id in range(11):
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        if batch_id == 9:
            with stop_at_commit("rows", after=1):
                table.append(batch_df, batch_id)
        table.append(batch_df, batch_id)
    assert sorted(collect_tuples(table.read())) == [(n,) for n in range(11)]
    assert table.read(before_batch=10).count() == 10
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3


def test_upsert_table_compacts_small_deltas_without_rewriting_large_snapshot(
    spark, output_dir
):
    initial_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "hash(id) AS value"
    )
    table = UpsertTable(spark, output_dir, initial_df.schema, ["id"], max_parts=2)
    table.upsert(initial_df, 0)
    for batch_id in range(1, 7):
        table.upsert(
            create_literal_df(spark, [(batch_id % 4, batch_id)], initial_df.schema),
            batch_id,
        )
    assert sorted(collect_tuples(table.read().filter("id < 4"))) == [
        (0, 4),
        (1, 5),
        (2, 6),
        (3, 3),
    ]
    assert table.read().count() == 20_000
    assert len(list(Path(output_dir).glob("*snapshot*"))) == 1
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3


def test_append_table_ignores_replayed_batch(spark, output_dir):
    table = AppendTable(spark, output_dir, spark.range(0).schema)
    assert table.read().count() == 0
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id + 1), batch_id)
    assert (table.read().count(), table.read(before_batch=1).count()) == (3, 1)


def test_upsert_table_keeps_latest_row_per_key_across_snapshots(spark, output_dir):
    schema = StructType.fromDDL("key string, value int")
    table = UpsertTable(spark, output_dir, schema, ["key"], max_parts=3)
    expected = {}
    for batch_id, keys in enumerate(
        [["a", None, "z"], ["a", "b"], ["b", None], [], ["c", "a"]]
    ):
        updates = dict.fromkeys(keys, batch_id)
        table.upsert(create_literal_df(spark, list(updates.items()), schema), batch_id)
        table.upsert(create_literal_df(spark, [("replayed", 0)], schema), batch_id)
        expected |= updates
        assert_same_rows(collect_tuples(table.read()), list(expected.items()))
    assert not any("000000-" in path for path in table.read().inputFiles())
