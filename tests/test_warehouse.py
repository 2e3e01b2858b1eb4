import pytest
from pyspark.sql.functions import col, current_timestamp, raise_error, when

from accrue.runtime import materialize
from accrue.sources.files import HadoopFileSystem
from accrue.sources.warehouse import Warehouse
from tests.support import day, make_df


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a folder"))


def values(df):
    return sorted(row.value for row in df.collect())


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    warehouse.replace("t", make_df(spark, value=[1, 2]), properties={"by": "first"})
    snapshot_df = warehouse.read("t")
    warehouse.replace("t", make_df(spark, value=["three"]))
    assert values(snapshot_df) == [1, 2] and values(warehouse.read("t")) == ["three"]
    assert warehouse.version("t") == 2 and warehouse.properties("t") == {}


def test_read_sees_latest_commit_from_another_writer(spark, warehouse):
    assert not warehouse.exists("t")
    for value in (1, 2):
        Warehouse(spark, warehouse.root).replace("t", make_df(spark, value=[value]))
    assert values(warehouse.read("t")) == [2]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", make_df(spark, value=[1]))
    failing_col = when(col("id") == 99, raise_error("stopped")).otherwise(col("id"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace("t", spark.range(100).select(failing_col.alias("value")))
    assert values(warehouse.read("t")) == [1]


def test_replace_days_overwrites_only_specified_partitions(spark, warehouse):
    warehouse.replace(
        "t", make_df(spark, date=map(day, [1, 2, 3]), value=[1, 2, 3]), by_day="date"
    )
    unchanged_dir, *replaced_dirs = warehouse.folders("t")
    changes_df = make_df(spark, date=map(day, [2, 4]), value=[20, 40])
    warehouse.replace_days("t", changes_df, [day(2), day(3), day(4)])
    assert warehouse.read("t").columns == ["date", "value"]
    assert values(warehouse.read("t")) == [1, 20, 40]
    assert values(warehouse.read("t", [day(1), day(3)])) == [1]
    assert warehouse.days("t") == [day(1), day(2), day(4)]
    assert (
        unchanged_dir in warehouse.folders("t")
        and warehouse.superseded("t") == replaced_dirs
    )


def test_append_preserves_existing_partition_rows(spark, warehouse):
    for value in (1, 2):
        warehouse.append(
            "t", make_df(spark, seen=[day(0)], value=[value]), by_day="seen"
        )
    assert values(warehouse.read("t", [day(0)])) == [1, 2]


@pytest.mark.parametrize("by_day", [None, "date"])
def test_empty_table_preserves_schema(spark, warehouse, by_day):
    empty_df = make_df(spark, date=[day(0)], value=[1.5]).filter("value < 0")
    warehouse.replace("t", empty_df, by_day)
    assert (
        warehouse.read("t").dtypes == empty_df.dtypes and warehouse.read("t").isEmpty()
    )


def test_persistent_view_is_visible_to_other_sessions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for value in (1, 2):
        warehouse.replace("t", make_df(spark, value=[value]))
        warehouse.replace_lasting_view("t", "default.lasting")
    assert values(spark.newSession().table("lasting")) == [2]


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="no table ghost"):
        warehouse.read("ghost")


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = f"{tmp_path}/note"
    fs.create_text(path, "première")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "second")
    assert fs.read_text(path) == "première"


def test_materialized_dataframe_is_not_recomputed(spark):
    df = materialize(spark.range(1).select(current_timestamp().alias("value")))
    assert values(df.select("*")) == values(df.select("*"))
