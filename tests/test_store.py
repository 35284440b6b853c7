from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark import SparkContext

from clickloom import DateWindow
from clickloom.distributed.scratch import (
    materialize,
    release,
    get_checkpoint_dir,
    short_lived_scratch,
)
from clickloom.queries.loading import load_action_files
from clickloom.session import configured
from clickloom.sources.store import STORE_CONF_KEY, StoreMismatch, TableStore
from tests.support import failing_once, make_export_rows, to_sorted_rows, write_shop

MARCH = DateWindow.parse("2016-03-01", "2016-04-01")
APRIL = DateWindow.parse("2016-04-01", "2016-05-01")


def test_save_overwrites_only_the_given_window(spark, store):
    store.save("numbers", spark.range(1), MARCH.label)
    old_df = store.save("numbers", spark.range(1, 3), APRIL.label)
    old_location = store.location("numbers", APRIL.label)
    store.save("numbers", spark.range(7, 8), APRIL.label)

    assert to_sorted_rows(store.read_windows("numbers")) == [
        (MARCH.start, MARCH.end, 0),
        (APRIL.start, APRIL.end, 7),
    ]
    assert to_sorted_rows(store.read("numbers", APRIL.label)) == [(7,)]
    assert to_sorted_rows(old_df) == [(1,), (2,)]
    assert store.obsolete() == [old_location]


def test_empty_result_overwrites_window(spark, store):
    store.save("numbers", spark.range(3), APRIL.label)
    store.save("numbers", spark.range(0), APRIL.label)
    assert store.read_windows("numbers").count() == 0


def test_partial_write_is_neither_read_nor_reused(spark, store):
    with failing_once(store, "numbers"):
        store.ensure("numbers", lambda: spark.range(5), stamp={"edition": 1})
    assert store.parts("numbers") == []
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    assert (
        store.ensure("numbers", lambda: spark.range(2), stamp={"edition": 1}).count()
        == 2
    )

    with failing_once(store, "numbers"):
        store.ensure("numbers", lambda: spark.range(5), stamp={"edition": 2})
    assert store.ensure("numbers", pytest.fail, stamp={"edition": 1}).count() == 2


def test_documents_round_trip_without_precision_loss(store):
    store.save_document("model", {"weight": 0.1 + 0.2})
    assert store.read_document("model") == {"weight": 0.1 + 0.2}


@pytest.mark.parametrize("name", ["../outside", "a/b", "", "_checkpoints", "*"])
def test_save_rejects_unsafe_table_names(spark, store, name):
    with pytest.raises(ValueError):
        store.save(name, spark.range(1))


def test_default_store_path_depends_only_on_shop_and_checkpoint_dirs(spark, tmp_path):
    store = TableStore.for_shop(spark, f"{tmp_path}/shop")
    store.save("numbers", spark.range(3), stamp={"edition": 1})
    with patch.object(SparkContext, "applicationId", "a later application"):
        reopened_store = TableStore.for_shop(
            spark.newSession(), f"file://{tmp_path}/shop/"
        )
        assert (
            reopened_store.ensure("numbers", pytest.fail, stamp={"edition": 1}).count()
            == 3
        )
    assert store.root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert TableStore.for_shop(spark, f"{tmp_path}/other").root != store.root


def test_version_increments_only_when_tracked_file_is_modified_or_deleted(
    store, tmp_path
):
    def get_version_after(apply_change) -> str:
        apply_change()
        return store.edition("loads", {"inbox": str(input_dir)}).root.rsplit("/", 1)[1]

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    first = input_dir / "first.csv"
    second = input_dir / "second.csv"
    writes = [
        partial(first.write_text, "a"),
        partial(second.write_text, "b"),
        partial(first.write_text, "c"),
    ]
    assert list(map(get_version_after, [*writes, first.unlink])) == [
        "loads-1",
        "loads-1",
        "loads-2",
        "loads-3",
    ]


def test_modified_files_are_reloaded_by_default_and_rejected_by_configured_store(
    spark, tmp_path
):
    def write_and_load(user: int) -> list[int]:
        lines = [
            "user_id,sku_id,time,model_id,type,cate,brand",
            f"{user},2,2016-04-01 10:00:00,,1,8,",
        ]
        shop = write_shop(
            tmp_path / "shop", action_export=make_export_rows({"1.csv": lines})
        )
        return [row.user_id for row in load_action_files(spark, shop).collect()]

    assert [write_and_load(111), write_and_load(222)] == [[111], [222]]
    with configured(spark, {STORE_CONF_KEY: f"{tmp_path}/store"}):
        assert write_and_load(111) == [111]
        with pytest.raises(StoreMismatch, match="1.csv"):
            write_and_load(222)


def test_configured_store_rejects_different_shop(spark, tmp_path):
    with configured(spark, {STORE_CONF_KEY: str(tmp_path)}):
        assert (
            TableStore.for_shop(spark, "/shop").root
            == TableStore.for_shop(spark, "/shop/").root
            == str(tmp_path)
        )
        with pytest.raises(StoreMismatch, match="/other"):
            TableStore.for_shop(spark, "/other")


def test_release_deletes_only_given_scratch_table_and_rejects_stored_tables(
    spark, store
):
    released_df = materialize(spark.range(3))
    retained_df = materialize(spark.range(3))
    released_file = Path(urlparse(released_df.inputFiles()[0]).path)
    release(released_df)
    assert not released_file.exists() and retained_df.count() == 3
    with pytest.raises(KeyError):
        release(store.save("numbers", spark.range(3)))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_short_lived_scratch_removes_only_its_own_files(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    retained_file = get_first_file(materialize(spark.range(3)))
    with short_lived_scratch(spark):
        temp_file = get_first_file(materialize(spark.range(3)))
        assert (
            temp_file.is_relative_to(get_checkpoint_dir(spark)) and temp_file.exists()
        )
    assert retained_file.exists() and not temp_file.exists()
