from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, isnull

from bassin.operators.frames import create_small_dataframe
from bassin.storage.partitioned import PartitionedTable
from bassin.storage.scratch import SHARED_FOLDER_SETTING, materialize, shared_folder
from bassin.storage.table import KeyedTable, Table
from bassin.storage.warehouse import Warehouse, schema_name
from tests.support import files_under, rows


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="is not true"):
        table.replace(spark.range(100).filter(isnull(assert_true(col("id") < 99))))
    assert rows(Table(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_replace_retains_old_files_and_isolates_existing_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    first_commit = table.replace(spark.range(1))
    original_df = table.read()
    original_files = files_under(tmp_path)
    table.replace(original_df.select((col("id") + 5).alias("id")))
    table.append(spark.range(1, 2))
    assert (rows(original_df), rows(table.read())) == ([(0,)], [(1,), (5,)])
    assert original_files.items() <= files_under(tmp_path).items()
    assert table.superseded() == [table.folder(first_commit)]


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), "id int").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_partition_overwrite_is_atomic_and_clears_partitions_without_new_rows(
    spark, tmp_path
):
    table = PartitionedTable(
        Table(spark, str(tmp_path), "id bigint"), "rest", col("id") % 3
    )
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="is not true"):
        table.replace(
            spark.range(9).filter(isnull(assert_true(col("id") < 8))), [0, 1, 2]
        )
    table.replace(spark.range(3, 4), [0, 1])
    assert (rows(table.read()), rows(table.read([1, 2]))) == ([(2,), (3,)], [(2,)])
    assert [folder.rsplit("/", 1)[1] for folder in table.superseded()] == [
        "rest=0",
        "rest=1",
    ]


def test_upserts_survive_replays_and_compaction(spark, tmp_path):
    keyed_table = KeyedTable(Table(spark, str(tmp_path)), ["key"], compact_every=2)
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": None}, {}, {"c": 3}, {"b": 4}]
    ):
        for _ in range(2):
            keyed_table.upsert(
                create_small_dataframe(spark, changes.items(), "key string, value int"),
                batch_id,
            )
        expected |= changes
        assert rows(keyed_table.read()) == sorted(expected.items())
        assert len(keyed_table.table.commits()) <= 2
    with pytest.raises(ValueError, match="checkpoint"):
        keyed_table.upsert(keyed_table.read(), batch_id=0)


@pytest.mark.parametrize(
    ("layer", "name"), [(" marts ", "MARTS"), (None, "PUBLIC"), (" ", "PUBLIC")]
)
def test_schema_names(layer, name):
    assert schema_name(layer) == name


def test_catalog_is_updated_when_table_is_replaced(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "l'entrepôt 1"), catalog_prefix="followed_"
    )
    for count in (1, 2):
        warehouse.replace(" extra ", "numbers", spark.range(count))
        assert spark.table("followed_EXTRA.numbers").count() == count


def test_materialize_writes_to_shared_folder(spark):
    folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(folder in file for file in materialize(spark.range(5)).inputFiles())


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)
