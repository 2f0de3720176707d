from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from panelmend.functions.literals import create_literal_df
from panelmend.operators.skew import BROADCAST_LIMIT_SETTING
from panelmend.sources import store as store_module
from panelmend.sources.scratch import (
    SHARED_FOLDER_SETTING,
    scratch_scope,
    get_shared_root,
    stage,
)
from panelmend.sources.storage import Location
from panelmend.sources.store import Store
from tests.helpers import (
    force_large_table_paths,
    assert_same_rows,
    count_shuffle_bytes,
    get_physical_plan,
    settings,
    started_jobs,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def create_key_value_df(spark, *rows):
    return create_literal_df(
        spark,
        [{"key": key, "value": value} for key, value in rows],
        "key string, value int",
    )


def test_replace_supersedes_previous_version_without_deleting_files(
    spark, store, tmp_path
):
    (tmp_path / "unrelated.txt").write_text("kept")
    with store.transaction() as txn:
        first_version_df = txn.replace("t", create_key_value_df(spark, ("a", 1)))
    with store.transaction() as txn:
        txn.replace("t", create_key_value_df(spark, ("b", 2)))
    assert_same_rows(store.read("t"), [("b", 2)])
    assert_same_rows(first_version_df, [("a", 1)])
    assert_same_rows(spark.read.parquet(*store.snapshot().unused_folders()), [("a", 1)])
    assert (tmp_path / "unrelated.txt").read_text() == "kept"


def test_unused_folders_excludes_uncommitted_and_unmanaged_folders(
    spark, store, tmp_path
):
    (tmp_path / "t" / "v1-backup").mkdir(parents=True)
    with store.transaction() as txn:
        txn.replace("t", create_key_value_df(spark, ("a", 1)))
    with store.transaction() as txn:
        txn.replace("t", create_key_value_df(spark, ("b", 2)))
        assert store.snapshot().unused_folders() == []
    assert len(store.snapshot().unused_folders()) == 1


def test_failed_transaction_commits_nothing(spark, store):
    with store.transaction() as txn:
        txn.replace("t", create_key_value_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped halfway"), store.transaction() as txn:
        txn.append("t", create_key_value_df(spark, ("b", 2)))
        txn.notes["done"] = True
        txn.replace(
            "u", spark.range(1).select(raise_error("stopped halfway").cast("int"))
        )
    assert_same_rows(store.read("t"), [("a", 1)])
    assert "u" not in store.snapshot()
    assert store.snapshot().notes == {}


def test_appends_accumulate_rows(spark, store):
    for value in range(3):
        with store.transaction() as txn:
            assert_same_rows(
                txn.append("t", create_key_value_df(spark, ("a", value))),
                [("a", value)],
            )
    assert_same_rows(store.read("t"), [("a", 0), ("a", 1), ("a", 2)])


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "WRITES_PER_BUNDLE", 2)
    folder_counts = []
    for value in range(6):
        with store.transaction() as txn:
            assert_same_rows(
                txn.append("t", create_key_value_df(spark, ("a", value))),
                [("a", value)],
            )
        folder_counts.append(len(store.snapshot().contents()["t"]))
    assert folder_counts == [1, 2, 2, 3, 2, 3]
    assert_same_rows(store.read("t"), [("a", value) for value in range(6)])


def create_range_df(spark, start, end, value):
    return spark.range(start, end).selectExpr("string(id) AS key", f"{value} AS value")


def test_upsert_rewrites_only_affected_buckets(spark, store):
    with store.transaction() as txn:
        txn.upsert("t", create_range_df(spark, 0, 4_000, 0), ["key"])
    folders_before = set(store.snapshot().contents()["t"])
    with store.transaction() as txn:
        txn.upsert("t", create_key_value_df(spark, ("7", 1)), ["key"])
    folders_after = set(store.snapshot().contents()["t"])
    assert (
        len(folders_before),
        len(folders_after),
        len(store.read("t").inputFiles()),
    ) == (8, 8, 8)
    assert (
        store.snapshot().unused_folders() == list(folders_before - folders_after)
        and len(folders_before - folders_after) == 1
    )
    assert_same_rows(store.read("t"), create_range_df(spark, 0, 4_000, "int(id = 7)"))


def test_bucket_count_increases_only_when_table_outgrows_buckets(spark, store):
    bucket_counts = []
    for value, end in enumerate([400, 400, 400, 400, 400, 400, 9_000]):
        with store.transaction() as txn:
            txn.upsert("t", create_range_df(spark, 0, end, value), ["key"])
        bucket_counts.append(len(store.snapshot().contents()["t"]))
    assert bucket_counts == [2] * 6 + [16]
    assert_same_rows(store.read("t"), create_range_df(spark, 0, 9_000, 6))


def test_read_after_upsert_is_plain_scan_and_lookup_prunes_buckets(spark, store):
    with force_large_table_paths(spark):
        for value in range(2):
            with store.transaction() as txn:
                txn.upsert(
                    "t", create_range_df(spark, 2_000 * value, 4_000, value), ["key"]
                )
        with started_jobs(spark) as jobs:
            plan = get_physical_plan(store.read("t"))
        assert not jobs and "Exchange" not in plan and "Join" not in plan

        matched_df = store.snapshot().rows_for(
            "t", create_key_value_df(spark, ("3000", 0), ("3000", 0), (None, 0))
        )
        assert len(
            matched_df.inputFiles()
        ) == 1 and "GreaterThanOrEqual(key,3000)" in get_physical_plan(matched_df)
        assert_same_rows(matched_df, [("3000", 1)])
        assert (
            store.snapshot().rows_for("t", create_key_value_df(spark)).collect() == []
        )


def create_wide_df(spark, start, end, step=1, version=0):
    """Create a key-value DataFrame whose 512-byte values are hashes, so they compress poorly."""
    hash_exprs = ", ".join(
        f"sha2(concat(id, '-{version}-{part}'), 512)" for part in range(4)
    )
    return spark.range(start, end, step).selectExpr(
        "string(id) AS key", f"concat({hash_exprs}) AS value"
    )


def test_lookup_above_broadcast_limit_shuffles_only_keys(spark, store):
    with store.transaction() as txn:
        txn.replace_keyed("t", create_wide_df(spark, 0, 8_000), ["key"], 8_000)
    requested_df = create_wide_df(spark, 0, 8_000, 3)
    with settings(
        spark,
        {BROADCAST_LIMIT_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        with started_jobs(spark) as jobs:
            matched_rows = (
                store.snapshot()
                .rows_for("t", requested_df.union(requested_df))
                .collect()
            )
    assert_same_rows(matched_rows, requested_df)
    assert count_shuffle_bytes(spark, jobs) < 8_000 * 512 / 8


def test_large_upserts_do_not_shuffle_unchanged_rows_until_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_ROWS_REGROUPED", 1_000)
    monkeypatch.setattr(store_module, "FILES_PER_BUCKET", 2)
    with store.transaction() as txn:
        txn.replace_keyed("t", create_wide_df(spark, 0, 8_000), ["key"], 8_000)
    file_counts, shuffle_bytes = [], []
    with settings(
        spark,
        {BROADCAST_LIMIT_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        for version in (1, 2):
            updates_df = create_wide_df(spark, 0, 200, version=version)
            with started_jobs(spark) as jobs, store.transaction() as txn:
                txn.upsert(
                    "t", updates_df, ["key"], remove=create_wide_df(spark, 200, 300)
                )
            shuffle_bytes.append(count_shuffle_bytes(spark, jobs))
            file_counts.append(len(store.read("t").inputFiles()))
            assert_same_rows(
                store.read("t"), updates_df.union(create_wide_df(spark, 300, 8_000))
            )
    assert shuffle_bytes[0] < 8_000 * 512 / 8
    assert file_counts == [16, 8]


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_upsert_updates_inserts_and_deletes_by_key(spark, store, broadcast_limit):
    steps = [
        (
            [("a", 1), ("a", 2), ("b", 1), (None, 1)],
            [],
            [("a", 1), ("a", 2), ("b", 1), (None, 1)],
        ),
        ([("a", 3), ("c", 3)], [None], [("a", 3), ("b", 1), ("c", 3)]),
        ([("b", 4), ("b", 5)], ["a", "b"], [("b", 4), ("b", 5), ("c", 3)]),
        ([("a", 6)], ["z"], [("a", 6), ("b", 4), ("b", 5), ("c", 3)]),
        ([], ["a", "b", "c"], []),
        ([("a", 7)], [], [("a", 7)]),
    ]
    for rows, deleted_keys, expected in steps:
        with settings(
            spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}
        ), store.transaction() as txn:
            txn.upsert(
                "t",
                create_key_value_df(spark, *rows),
                ["key"],
                create_key_value_df(spark, *((key, 0) for key in deleted_keys)),
            )
        assert_same_rows(store.read("t"), expected)


def test_upsert_rejects_unkeyed_table(spark, store):
    with pytest.raises(
        ValueError, match="not keyed by key"
    ), store.transaction() as txn:
        txn.replace("t", create_key_value_df(spark, ("a", 1)))
        txn.upsert("t", create_key_value_df(spark, ("a", 2)), ["key"])


def export(store, text):
    with store.transaction() as txn:
        txn.export(
            "report", lambda folder: (folder / f"{text}.txt").publish(text.encode())
        )


def test_current_export_has_stable_path_and_previous_exports_are_retained(
    store, tmp_path
):
    export(store, "first")
    previous_snapshot = store.snapshot()
    export(store, "second")
    assert [file.name for file in (tmp_path / "exports/report").glob("*.txt")] == [
        "second.txt"
    ]
    assert store.snapshot().unused_folders() == [
        str(previous_snapshot.folder("report"))
    ]
    assert (previous_snapshot.folder("report") / "first.txt").exists()
    with store.transaction() as txn:
        txn.forget("report")
    assert (
        not (tmp_path / "exports/report").exists()
        and len(store.snapshot().unused_folders()) == 2
    )


def test_next_commit_completes_interrupted_export_move(store, tmp_path, monkeypatch):
    original_move_to = Location.move_to

    def fail_before_publishing(source, target):
        if target.name == "report":
            raise OSError("stopped halfway")
        original_move_to(source, target)

    export(store, "first")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped halfway"
    ):
        patch.setattr(Location, "move_to", fail_before_publishing)
        export(store, "second")
    assert (store.snapshot().folder("report") / "second.txt").exists()
    with store.transaction():
        pass
    assert (tmp_path / "exports/report/second.txt").exists()


def test_export_does_not_overwrite_unmanaged_folder(store, tmp_path):
    (tmp_path / "exports/report").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="will not be replaced"):
        export(store, "first")


def test_remove_superseded_deletes_only_versions_from_same_run(spark, store, tmp_path):
    export(Store(spark, tmp_path), "earlier run")
    export(store, "superseded")
    export(store, "current")
    store.remove_superseded()
    assert sorted(file.stem for file in tmp_path.rglob("*.txt")) == [
        "current",
        "earlier run",
    ]


def test_owned_store_rejects_other_jobs(store):
    for _ in range(2):
        with store.owned_by("merging").transaction():
            pass
    with pytest.raises(RuntimeError, match="belongs to the job that does the merging"):
        store.owned_by("scoring")
    with pytest.raises(RuntimeError, match="belongs to"), store.transaction():
        pass


def test_concurrent_write_conflict_rejects_later_commit(store):
    with pytest.raises(FileExistsError), store.transaction() as slower_txn:
        slower_txn.notes["writer"] = "slower"
        with store.transaction() as faster_txn:
            faster_txn.notes["writer"] = "faster"
    assert store.snapshot().notes == {"writer": "faster"}


def test_reading_unknown_table_raises_lookup_error(store):
    with pytest.raises(LookupError, match="Nothing named 'cleaned'"):
        store.read("cleaned")


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = stage(spark.range(3), "outside")
    with scratch_scope():
        staged_file = Path(
            stage(spark.range(3), "inside").inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.exists() and staged_file.is_relative_to(
            spark.conf.get(SHARED_FOLDER_SETTING)
        )
    assert not staged_file.exists()
    assert outer_df.count() == 3


def test_shared_root_falls_back_to_local_folder_only_in_local_mode():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(get_shared_root(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_root(make_fake_session("yarn"))
