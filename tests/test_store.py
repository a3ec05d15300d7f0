"""Tests that table commits are atomic and that cleanup removes only the writer's own files."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aerolag.session import EXECUTION_SETTINGS, apply_execution_settings
from aerolag.storage.files import HadoopFileSystem
from aerolag.storage.layouts import Layout, by_hour
from aerolag.storage.scratch import SHARED_FOLDER_SETTING, scratch_store, shared_folder
from tests import builders as make
from tests.comparison import assert_same_rows

PARTITIONED_LAYOUT = Layout(partition_by=("part",))


@pytest.fixture
def rows(spark):
    return lambda *values: make.make_df(spark, "part int, value string", values)


def test_replace_accepts_df_derived_from_same_table(store, rows):
    table = store.table("t", PARTITIONED_LAYOUT)
    table.replace(rows((1, "a"), (2, "b"), (None, "c")))
    table.replace(table.read().filter("value != 'b'"))
    assert_same_rows(table.read(), [(1, "a"), (None, "c")])


def test_append_drops_partitions_in_same_commit(store, rows):
    table = store.table("t", PARTITIONED_LAYOUT)
    table.append(rows((1, "a"), (2, "b")))
    table.append(rows((2, "c"), (3, "d")), dropping={("2",)}, marks={"step": 4})
    assert_same_rows(table.read(), [(1, "a"), (2, "c"), (3, "d")])
    assert_same_rows(table.read({("3",)}), [(3, "d")])
    assert (table.version(), table.mark("step")) == (2, 4)


def test_failed_or_interrupted_write_leaves_table_unchanged(store, rows, stops):
    table = store.table("t")
    with stops.before_commit(table.path):
        table.replace(rows((1, "lost")))
    assert not table.exists()

    table.replace(rows((1, "kept")))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", F.raise_error("broken").cast("string"))
        )
    assert_same_rows(store.read("t"), [(1, "kept")])


def test_empty_table_preserves_schema(store, rows):
    saved_df = store.save("t", rows(), PARTITIONED_LAYOUT)
    assert (saved_df.dtypes, saved_df.count()) == (
        [("part", "int"), ("value", "string")],
        0,
    )


def test_read_raises_for_missing_table(store):
    with pytest.raises(FileNotFoundError):
        store.read("t")


def test_append_requires_matching_schema(store, rows):
    table = store.table("t")
    table.append(rows((1, "a")))
    table.append(rows((2, "b")).select("value", "part"))
    for column in ("value", "note"):
        with pytest.raises(TypeError):
            table.append(rows((3, "c")).withColumn(column, F.lit(1)))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_unused_folders_from_other_runs_are_listed_but_not_deleted(store, rows):
    store.save("t", rows((1, "of an earlier run")))
    (previous_run_dir,) = Path(store.path("t"), "data").iterdir()
    table = store.table("t")
    for value in ("first", "second", "third"):
        table.replace(rows((1, value)))

    retained_values = [
        pq.read_table(file)["value"][0].as_py()
        for file in previous_run_dir.parent.glob("*/*.parquet")
    ]
    assert sorted(retained_values) == ["of an earlier run", "second", "third"]
    assert str(previous_run_dir) in table.unused_folders()
    assert len(table.unused_folders()) == 2


def test_commit_retention_prunes_only_current_run_commits(store, rows, monkeypatch):
    monkeypatch.setattr("aerolag.storage.store._COMMITS_KEPT", 2)
    store.save("t", rows((1, "of an earlier run")))
    table = store.table("t")
    for part in range(4):
        table.append(rows((part, "appended")))
    versions = sorted(
        int(file.stem) for file in Path(table.path, "commits").glob("[0-9]*.json")
    )
    assert (versions, store.read("t").count()) == ([1, 4, 5], 5)


def test_second_writer_fails_on_commit_conflict(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = str(tmp_path / "1.json")
    fs.create_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "second")
    assert fs.read_text(path) == "first"


def test_table_path_cannot_escape_store_root(store):
    for name in ("..", "../other", "/etc"):
        assert Path(store.path(name)).resolve().parent == Path(store.root).resolve()


def test_time_partitions_use_utc_and_files_have_min_max_statistics(spark, store):
    table = store.table("t", by_hour("time"))
    table.replace(
        make.make_df(spark, "time timestamp", [(make.at(23.5),), (make.at(24),)])
    )
    assert table.partitions() == {("2025-03-08", "23"), ("2025-03-09", "0")}
    assert table.read().columns == ["time"]
    for file in Path(table.path).rglob("*.parquet"):
        assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max


def test_execution_settings_preserve_user_overrides(spark):
    session = spark.newSession()
    overridden_key = next(iter(EXECUTION_SETTINGS))
    session.conf.set(overridden_key, "false")
    apply_execution_settings(session)
    settings = {key: session.conf.get(key) for key in EXECUTION_SETTINGS}
    assert settings == {**EXECUTION_SETTINGS, overridden_key: "false"}


def test_scratch_store_uses_configured_shared_folder(spark):
    assert scratch_store(spark, "test").root.startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_shared_folder_raises_when_unconfigured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
