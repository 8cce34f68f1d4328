"""Tests for table storage and the shared checkpoint directory."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from feederlake.session import materialize, get_checkpoint_dir
from feederlake.sources.files import Location
from feederlake.sources.tables import DerivedTable, FileTable
from tests.builders import collect_by_key, make_df

FIELDS = {"id": "int", "place": "string", "value": "string"}


@pytest.fixture
def derived(spark, tmp_path):
    return DerivedTable(
        Location(spark, str(tmp_path / "table")), ["place"], name="default.places"
    )


def content(table):
    """Return rows keyed by ID, asserting that library and catalog reads match."""
    rows = collect_by_key(table.read(), "id", "place", "value")
    assert (
        collect_by_key(
            table.folder.spark.newSession().table(table.name), "id", "place", "value"
        )
        == rows
    )
    return rows


def test_special_partition_values_round_trip_through_replace_and_merge(spark, derived):
    special_values = [
        None,
        "",
        " ",
        "a ",
        "A",
        "a",
        "São/Tomé=1%",
        "007",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 999,
    ]
    derived.replace(
        make_df(
            spark,
            FIELDS,
            [(i, place, "old") for i, place in enumerate(special_values * 2)],
        )
    )
    derived.merge(
        make_df(
            spark, FIELDS, [(i, place, "new") for i, place in enumerate(special_values)]
        ),
        ["id"],
    )
    expected = [(place, value) for value in ("new", "old") for place in special_values]
    assert content(derived) == dict(enumerate(expected))


@pytest.mark.parametrize("third_place", ["west", ""])
def test_partition_filter_prunes_other_partitions(
    spark, derived, tmp_path, third_place
):
    derived.replace(
        make_df(
            spark, FIELDS, [(1, "São ", "x"), (2, "south", "x"), (3, third_place, "x")]
        )
    )
    [pruned_file] = tmp_path.glob("table/*/place=south/*.parquet")
    pruned_file.write_bytes(b"corrupted on purpose for the test")
    for df in (derived.read(), spark.table(derived.name)):
        assert [row.id for row in df.filter("place = 'São '").collect()] == [1]


def test_replace_drops_old_partitions_and_columns(spark, derived):
    derived.replace(make_df(spark, FIELDS, [(1, "", "old")]))
    derived.replace(make_df(spark, {"place": "string", "size": "int"}, [("south", 5)]))
    for df in (derived.read(), spark.table(derived.name)):
        assert [row.asDict() for row in df.collect()] == [{"place": "south", "size": 5}]


def test_merge_moves_rows_between_partitions_in_orc_table(spark, tmp_path):
    table = DerivedTable(
        Location(spark, str(tmp_path)), ["place"], "orc", "default.places"
    )
    table.replace(
        make_df(spark, FIELDS, [(1, "a", "x"), (None, "b", "x"), (3, "calm", "x")])
    )
    updates_df = make_df(
        spark, FIELDS, [(1, "b", "moved"), (None, "b", "same key"), (4, "c", "added")]
    )
    for _ in range(2):
        table.merge(updates_df, ["id"])
        assert content(table) == {
            3: ("calm", "x"),
            **collect_by_key(updates_df, "id", "place", "value"),
        }
    assert all(path.endswith(".orc") for path in table.read().inputFiles())


def test_merge_deletes_in_scope_keys_missing_from_source(spark, derived):
    derived.replace(
        make_df(spark, FIELDS, [(1, "a", "x"), (2, "a", "x"), (3, "b", "x")])
    )
    scope_df = make_df(spark, {"id": "int"}, [(1,), (3,)])
    derived.merge(make_df(spark, FIELDS, []), ["id"], scope_df)
    assert content(derived) == {2: ("a", "x")}


def test_failed_write_preserves_existing_rows(spark, derived):
    initial_df = make_df(spark, FIELDS, [(1, "a", "x")])
    derived.replace(initial_df)
    failing_df = materialize(initial_df).withColumn(
        "value", raise_error(lit("lost")).cast("string")
    )
    for write in (derived.replace, lambda df: derived.merge(df, ["id"])):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
        assert content(derived) == {1: ("a", "x")}


def test_read_raises_if_table_is_not_built(derived):
    with pytest.raises(FileNotFoundError, match="not been built"):
        derived.read()


def test_append_ignores_temporary_files_from_interrupted_write(spark, tmp_path):
    path = tmp_path / "table"
    table = FileTable(Location(spark, str(path)), FIELDS, ["place"])
    assert table.read().isEmpty()
    table.append(make_df(spark, FIELDS, [(1, "a", "x")]), piece=col("id"))
    shutil.copytree(
        path / "place=a", path / "_temporary/0/task_202601010000_0001_m_000000/place=b"
    )
    table.append(make_df(spark, FIELDS, [(2, "", "y")]), piece=col("id"))
    assert collect_by_key(table.read(), "id", "place", "value") == {
        1: ("a", "x"),
        2: ("", "y"),
    }


def test_write_json_overwrites_on_local_and_hadoop_filesystems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./in", tmp_path.as_uri()
    )
    for folder in (f"{tmp_path}/plain", "viewfs://store/in/mounted"):
        file = Location(spark, folder) / "notes.json"
        assert file.read_json() is None
        for number in range(2):
            file.write_json({"number": number})
            assert file.read_json() == {"number": number}


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file, *_] = materialize(spark.range(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
