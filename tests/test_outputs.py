"""Tests for versioned outputs and scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tastegrid.session import run_concurrently, create_local_dataframe
from tastegrid.sources.outputs import VersionedOutput, table_digest
from tastegrid.sources.scratch import (
    CHECKPOINT_SETTING,
    WAREHOUSE_SETTING,
    Scratch,
    scratch_scope,
)


def test_interrupted_publish_preserves_previous_version(spark, tmp_path):
    with VersionedOutput(spark, tmp_path).publish() as folder:
        folder.write("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), VersionedOutput(
        spark, tmp_path
    ).publish() as folder:
        folder.write("numbers", spark.range(5))
        raise KeyboardInterrupt
    assert VersionedOutput(spark, tmp_path).read("numbers").count() == 3

    with VersionedOutput(spark, tmp_path).publish() as folder:
        folder.write("numbers", spark.range(7))
    assert VersionedOutput(spark, tmp_path).read("numbers").count() == 7
    assert VersionedOutput(spark, tmp_path).read_appended("numbers").count() == 10


def test_step_runs_once_per_label(spark, tmp_path):
    calls = []
    folders = [
        VersionedOutput(spark, tmp_path).once(label, calls.append)
        for label in ("a", "b", "a")
    ]
    assert calls == folders[:2]
    assert folders[2] == folders[0]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with VersionedOutput(spark, tmp_path).publish() as folder:
        folder.write_json("settings.json", {"seed": 1})
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert VersionedOutput(spark, tmp_path).latest().read_json("settings.json") == {
        "seed": 1
    }


def test_missing_output_and_invalid_label_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedOutput(spark, tmp_path / "missing").latest()
    with pytest.raises(ValueError):
        VersionedOutput(spark, tmp_path).once("../elsewhere", print)


def test_scratch_uses_checkpoint_dir_and_discards_only_its_own_folder(spark):
    retained = Scratch(spark)
    discarded = Scratch(spark)
    assert Path(retained.path).parent == Path(spark.conf.get(CHECKPOINT_SETTING))
    for folder in (retained, discarded):
        folder.write_json("a.json", {})
    discarded.discard()
    assert retained.has("a.json") and not discarded.has("a.json")


def test_scratch_scope_discards_only_folders_created_in_scope(spark):
    unscoped = Scratch(spark)
    with scratch_scope():
        scoped = Scratch(spark)
        for folder in (unscoped, scoped):
            folder.write_json("a.json", {})
    assert unscoped.has("a.json") and not scoped.has("a.json")


def without_checkpoint_folder(spark, master, warehouse_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    settings = {WAREHOUSE_SETTING: str(warehouse_dir)}
    return SimpleNamespace(
        sparkContext=context, conf=settings, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_falls_back_to_warehouse_dir_in_local_mode(spark, tmp_path):
    session = without_checkpoint_folder(spark, "local[2]", tmp_path / "warehouse")
    assert Path(Scratch(session).path).parent == tmp_path / "warehouse"


def test_scratch_requires_checkpoint_dir_on_cluster(spark, tmp_path):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        Scratch(without_checkpoint_folder(spark, "yarn", tmp_path))


def test_publish_cleans_up_scratch_folders_from_all_threads(spark, tmp_path):
    with VersionedOutput(spark, tmp_path).publish():
        folders = [Scratch(spark), *run_concurrently(spark, [lambda: Scratch(spark)])]
        assert all(Path(folder.path).exists() for folder in folders)
    assert not any(Path(folder.path).exists() for folder in folders)


def test_digest_is_sensitive_to_duplicates_and_nulls_but_not_row_order(spark):
    def digest(*rows):
        return table_digest(create_local_dataframe(spark, rows, "a BIGINT, b BIGINT"))

    first, second, third = (1, 1), (2, 2), (3, 3)
    assert digest(first, first, third) == digest(third, first, first)
    assert digest(first, first, third) != digest(second, second, third)
    assert len({digest((1, None)), digest((None, 1)), digest()}) == 3
