"""Tests for atomic batch writes to the table store, and for shared scratch space and its cleanup."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from loanbook.errors import ConcurrentWriteError
from loanbook.sources import scratch, store
from loanbook.sources.store import Store
from tests.compare import frame, collect_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(spark, "key string, value int", list(pairs))


def test_upserts_update_and_delete_rows_and_compact_parts(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MOST_PARTS", 3)
    steps = [
        (rows(("a", 1), ("b", 1), (None, 1)), None, {"a": 1, "b": 1, None: 1}),
        (rows(("a", 2), (None, 2)), rows(("a", 1), ("b", 1)), {"a": 2, None: 2}),
        (rows(("b", 3)), rows((None, 2)), {"a": 2, "b": 3}),
        (rows(("c", 4)), None, {"a": 2, "b": 3, "c": 4}),
    ]
    for upserts_df, deletes_df, expected in steps:
        table_store = Store(spark, str(tmp_path))
        with table_store.batch():
            table_store.upsert("t", ["key"], upserts_df, instead_of=deletes_df)
        current_df = Store(spark, str(tmp_path)).read("t")
        assert sorted(collect_rows(current_df), key=str) == sorted(
            expected.items(), key=str
        )
    assert len({Path(file).parent for file in current_df.inputFiles()}) == 1


def test_small_deltas_are_compacted_without_rewriting_base_files(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MOST_PARTS", 2)
    expected = {f"key {n}": n for n in range(20_000)}
    table_store = Store(spark, str(tmp_path))
    with table_store.batch():
        base_files = table_store.replace("t", rows(*expected.items())).inputFiles()
    with table_store.batch():
        table_store.upsert(
            "t", ["key"], rows(("key 1", -1)), instead_of=rows(("key 2", 2))
        )
    with table_store.batch():
        table_store.upsert("t", ["key"], rows(("key 1", -2)))

    del expected["key 2"]
    current_df = Store(spark, str(tmp_path)).read("t")
    assert sorted(collect_rows(current_df)) == sorted({**expected, "key 1": -2}.items())
    assert set(base_files) < set(current_df.inputFiles())
    unused_parts = table_store.unused_parts()
    assert len(unused_parts) == 2
    assert not any(
        part in file for part in unused_parts for file in current_df.inputFiles()
    )


def test_lookup_handles_upserts_null_keys_and_hot_keys_across_compaction(
    spark, rows, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MOST_PARTS", 2)
    table_store = Store(spark, str(tmp_path), {"t": "key"})
    key_columns = ["key", "value"]
    hot_rows = {("hot", n) for n in range(300)}
    with table_store.batch():
        table_store.replace("t", rows((None, 0), *((f"k{n}", n) for n in range(300))))
    for upserts_df, deletes_df, expected in [
        (rows(*hot_rows), rows(("k1", 1)), {(None, 0), ("k2", 2), *hot_rows}),
        (rows((None, 5)), rows((None, 0)), {(None, 5), ("k2", 2), *hot_rows}),
    ]:
        with table_store.batch():
            table_store.upsert("t", key_columns, upserts_df, instead_of=deletes_df)
        keys_df = rows(
            *((name, 0) for name in [None, "k1", "k2", "k2", "hot", "absent"])
        )
        assert Counter(collect_rows(table_store.lookup("t", keys_df))) == Counter(
            expected
        )
    assert collect_rows(table_store.lookup("t", rows(("k3", 0)))) == [("k3", 3)]
    assert table_store.read("t").count() == 600


def test_second_concurrent_writer_is_rejected(spark, rows, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    with first.batch():
        first.append("t", rows(("a", 1)))
    with pytest.raises(ConcurrentWriteError), second.batch():
        second.append("t", rows(("b", 2)))
    assert collect_rows(Store(spark, str(tmp_path)).read("t")) == [("a", 1)]


def test_failed_batch_is_rolled_back(spark, rows, tmp_path):
    table_store = Store(spark, str(tmp_path))
    with table_store.batch():
        table_store.append("t", rows(("a", 1)))
    with pytest.raises(OSError), table_store.batch():
        table_store.append("t", rows(("b", 2)))
        table_store.replace("other", rows(("c", 3)))
        table_store.notes["seen"] = True
        raise OSError("stopped")
    for reader in (table_store, Store(spark, str(tmp_path))):
        assert collect_rows(reader.read("t")) == [("a", 1)]
        assert "other" not in reader and not reader.notes


def test_stash_scope_deletes_only_its_own_files(spark, rows):
    outer_df = scratch.stash(rows(("a", 1)))
    with scratch.stash_scope(spark):
        files = scratch.stash(rows(("b", 2))).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert collect_rows(outer_df) == [("a", 1)]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR_KEY: "hdfs:///scratch"}, sparkContext=context
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///scratch"
