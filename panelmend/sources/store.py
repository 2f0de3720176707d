"""Versioned output folder for a job: named Parquet tables and exports that are committed together atomically.

Every write goes to a new subfolder. A small JSON manifest in `_versions` then records which subfolders are current,
so a job that fails midway leaves the previous output readable, and replacing an output never deletes data.
Concurrent writers are not supported.

A keyed table is partitioned by a hash *bucket* of its first key column, and sorted by key within each bucket. Lookups
and upserts touch only the buckets of their keys, and reading any table is a plain scan.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from panelmend.operators.digests import Digest, compute_digest
from panelmend.operators.key_filters import filter_by_keys
from panelmend.operators.skew import MAX_TASKS, total_weight
from panelmend.sources.scratch import allocate_folder, scratch_scope
from panelmend.sources.storage import Location, ManagedFolder, PathLike

# Tiered compaction: this many appends are compacted into one folder, as are this many folders of each higher tier.
# A long-running stream thus leaves few folders, while each row is rewritten only a logarithmic number of times.
WRITES_PER_BUNDLE = 8
# If the buckets affected by an upsert hold more rows than this, their unchanged rows are copied without a shuffle.
# That adds one file per bucket, so they are all compacted once they average FILES_PER_BUCKET files.
MOST_ROWS_REGROUPED = 500_000
FILES_PER_BUCKET = 4
EXPORTS = "exports"

_BUCKET_COLUMN = "_bucket"
_ORIGIN_COLUMN = "_origin"
_VERSION_DIR_PATTERN = re.compile(r"v(?P<version>\d+)-[0-9a-f]{32}")


class Snapshot:
    """A single version of a store. `notes` holds the metadata committed with it, such as row counts."""

    def __init__(self, spark: SparkSession, root: Location, manifest: dict):
        self.spark = spark
        self.version: int = manifest["version"]
        self.notes: dict = manifest["notes"]
        self._root = root
        self._entries: dict[str, dict] = manifest["entries"]

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def folder(self, name: str) -> Location:
        """Return the data folder of a replaced table or an export. For the current export this is `exports/<name>`."""
        folder = self._entry(name)["folders"][0]
        return self._root / (
            f"{EXPORTS}/{name}" if self._published(name) == folder else folder
        )

    def read(self, name: str) -> DataFrame:
        return self._read_folders(name, self._entry(name)["folders"])

    def rows_for(self, name: str, lookup_df: DataFrame) -> DataFrame:
        """Return the rows of a keyed table that match `lookup_df` on the first key column. Reads `lookup_df` twice."""
        entry = self._entry(name)
        key_field = StructType.fromJson(entry["schema"])[entry["key"][0]]
        key_col = col(key_field.name)
        keys_df = lookup_df.select(
            col(key_field.name).cast(key_field.dataType)
        ).dropna()
        buckets = collect_set(_bucket([key_field.name], entry["n_buckets"]))
        buckets, min_key, max_key, weight = keys_df.agg(
            buckets, F.min(key_col), F.max(key_col), total_weight(keys_df)
        ).first()
        candidates_df = self._read_folders(
            name, _get_bucket_folders(entry, buckets)
        ).filter(key_col.between(min_key, max_key))
        return filter_by_keys(candidates_df, key_col, keys_df, weight, keep=True)

    def contents(self) -> dict[str, list[str]]:
        """Return the folders that make up each table and export."""
        tables = {
            name: entry["folders"]
            for name, entry in self._entries.items()
            if "schema" in entry
        }
        non_tables = {
            name: [str(self.folder(name))]
            for name in self._entries
            if name not in tables
        }
        return {
            name: [f"{self._root}/{folder}" for folder in folders]
            for name, folders in tables.items()
        } | non_tables

    def unused_folders(self) -> list[str]:
        """List unreferenced subfolders and buckets from older versions and failed jobs, for retention cleanup.

        Folders of later versions are never listed, since a running job may be about to commit them.
        """
        referenced = {
            folder for entry in self._entries.values() for folder in entry["folders"]
        }
        referenced_parents, candidates = {
            folder.rpartition("/")[0] for folder in referenced
        }, []
        for name in self._root.folder_names():
            for match in filter(
                None,
                map(_VERSION_DIR_PATTERN.fullmatch, (self._root / name).folder_names()),
            ):
                if (folder := f"{name}/{match[0]}") in referenced_parents:
                    candidates += [
                        f"{folder}/{bucket}"
                        for bucket in (self._root / folder).folder_names()
                    ]
                elif int(match["version"]) <= self.version:
                    candidates.append(folder)
        return [
            f"{self._root}/{folder}"
            for folder in candidates
            if folder not in referenced
        ]

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise LookupError(
                f"Nothing named '{name}' has been written to {self._root}"
            )
        return self._entries[name]

    def _read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._entry(name)["schema"])
        )
        return reader.parquet(*(f"{self._root}/{folder}" for folder in folders))

    def _published(self, name: str) -> str | None:
        """Return the versioned subfolder currently published at `exports/<name>`, if any."""
        origin_file = self._root / f"{EXPORTS}/{name}/{_ORIGIN_COLUMN}"
        match = origin_file.exists() and _VERSION_DIR_PATTERN.fullmatch(
            origin_file.read_bytes().decode()
        )
        return f"{name}/{match[0]}" if match else None


class Transaction(Snapshot):
    """The pending next version of a store. It reads its own writes, which other readers see only after the commit.

    Different tables may be written from different threads.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        manifest: dict,
        made: list[ManagedFolder],
    ):
        super().__init__(spark, root, manifest)
        self._made = made

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        self._entries[name] = {
            "schema": df.schema.jsonValue(),
            "folders": [self._write(name, df)],
        }
        return self.read(name)

    def replace_keyed(
        self, name: str, df: DataFrame, key: Sequence[str], n_rows: int
    ) -> DataFrame:
        """Like `replace`, but bucket the table for lookups and upserts by `key`. `n_rows` is the estimated size."""
        entry = {
            "schema": df.schema.jsonValue(),
            "key": list(key),
            "n_buckets": _choose_bucket_count(n_rows),
        }
        self._entries[name] = {
            **entry,
            "most_rows": n_rows,
            "folders": self._write_buckets(name, df, entry),
        }
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to an unkeyed table and return the written rows."""
        if name not in self:
            return self.replace(name, df)
        entry = self._entries[name]
        entry["n_appends"] = n_appends = entry.get("n_appends", 0) + 1
        folders = entry["folders"]
        folders.append(self._write(name, df))
        appended_df = self._read_folders(name, folders[-1:])
        while n_appends % WRITES_PER_BUNDLE == 0:
            folders[-WRITES_PER_BUNDLE:] = [
                self._write(
                    name, self._read_folders(name, folders[-WRITES_PER_BUNDLE:])
                )
            ]
            n_appends //= WRITES_PER_BUNDLE
        return appended_df

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
        source: DataFrame | None = None,
    ) -> None:
        """Delete the keys in `remove` and upsert `df`, replacing all existing rows with matching keys.

        Key comparison is null-safe. Both DataFrames are read several times, so they should be materialized. Only the
        affected buckets are rewritten, unless the table has outgrown its bucket count.

        If given, `source` must be materialized and have exactly the keys of `df`. The keys are then read from it, so
        `df` is computed only once.
        """
        keys_df = (df if source is None else source).select(*key)
        if name not in self:
            self.replace_keyed(name, df, key, keys_df.count())
            return
        entry = self._entries[name]
        if entry.get("key") != list(key):
            raise ValueError(
                f"Another job wrote '{name}' in {self._root}; it is not keyed by {', '.join(key)}"
            )
        changed_keys_df = (
            keys_df if remove is None else keys_df.union(remove.select(*key))
        )
        buckets = collect_set(_bucket(key, entry["n_buckets"]))
        buckets, n_changed, weight = changed_keys_df.agg(
            buckets, count("*"), total_weight(changed_keys_df)
        ).first()
        if not buckets:
            return

        def filter_unchanged(existing_df: DataFrame) -> DataFrame:
            return filter_by_keys(
                existing_df, struct(*key), changed_keys_df, weight, keep=False
            )

        def needs_rebucketing() -> bool:
            return _choose_bucket_count(entry["most_rows"]) > 2 * entry["n_buckets"]

        entry["most_rows"] += n_changed
        if needs_rebucketing():
            entry["most_rows"] = self.read(name).count() + n_changed
        if needs_rebucketing():
            self.replace_keyed(
                name,
                filter_unchanged(self.read(name)).unionByName(df),
                key,
                entry["most_rows"],
            )
            return
        affected_folders = _get_bucket_folders(entry, buckets)
        existing_df = self._read_folders(name, affected_folders)
        is_large = (
            entry["most_rows"] * len(affected_folders)
            > MOST_ROWS_REGROUPED * entry["n_buckets"]
        )
        if is_large and len(existing_df.inputFiles()) < FILES_PER_BUCKET * len(
            affected_folders
        ):
            new_folders = self._write_buckets(
                name, df, entry, bucketed=filter_unchanged(existing_df)
            )
        else:
            new_folders = self._write_buckets(
                name, filter_unchanged(existing_df).unionByName(df), entry
            )
        entry["folders"] = sorted(
            {*entry["folders"], *new_folders}.difference(affected_folders)
        )

    def replace_folder(self, name: str) -> Location:
        """Return a new path for files in another format, which supersede any earlier files stored under `name`."""
        self._entries[name] = {"folders": [self._new_subfolder(name)]}
        return self.folder(name)

    def export(self, name: str, write_fn: Callable[[Location], None]) -> None:
        """Call `write_fn` to populate a new folder, which the commit moves to `exports/<name>` for external tools."""
        if (
            export_path := self._root / f"{EXPORTS}/{name}"
        ).exists() and not self._published(name):
            raise FileExistsError(
                f"{export_path} is not an export of this output folder, and will not be replaced"
            )
        folder = self.replace_folder(name)
        write_fn(folder)
        (folder / _ORIGIN_COLUMN).publish(folder.name.encode())
        self._entries[name]["is_export"] = True

    def forget(self, *names: str) -> None:
        """Drop the named tables, exports and notes from this version onward, without deleting their files."""
        for name in names:
            self._entries.pop(name, None)
            self.notes.pop(name, None)

    def commit(self) -> None:
        """Make this the current version. If publishing its exports is interrupted, the next commit completes it."""
        manifest = {
            "version": self.version + 1,
            "notes": self.notes,
            "entries": self._entries,
        }
        _manifest_path(self._root, self.version + 1).publish(
            json.dumps(manifest).encode()
        )
        current_exports = {
            name: entry["folders"][0]
            for name, entry in self._entries.items()
            if entry.get("is_export")
        }
        for name in {*current_exports, *(self._root / EXPORTS).folder_names()}:
            export_path = self._root / f"{EXPORTS}/{name}"
            published_folder = self._published(name)
            if published_folder not in (None, current_exports.get(name)):
                export_path.move_to(self._root / published_folder)
            if current_exports.get(name) not in (None, published_folder):
                (self._root / current_exports[name]).move_to(export_path)

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self._new_subfolder(name)
        df.write.parquet(f"{self._root}/{folder}")
        return folder

    def _write_buckets(
        self, name: str, df: DataFrame, entry: dict, bucketed: DataFrame | None = None
    ) -> list[str]:
        """Write `df` partitioned by bucket and return the bucket folders.

        Rebalancing produces one file per typical bucket and splits the bucket of a skewed key across many tasks.
        `bucketed` rows are read from existing bucket files, so they are written without a shuffle.
        """
        folder = self._new_subfolder(name)
        bucket_col = _bucket(entry["key"], entry["n_buckets"])
        partitioned_df = df.withColumn(_BUCKET_COLUMN, bucket_col).hint(
            "rebalance", _BUCKET_COLUMN
        )
        if bucketed is not None:
            partitioned_df = bucketed.withColumn(
                _BUCKET_COLUMN, bucket_col
            ).unionByName(partitioned_df)
        partitioned_df.sortWithinPartitions(
            _BUCKET_COLUMN, *entry["key"]
        ).write.partitionBy(_BUCKET_COLUMN).parquet(f"{self._root}/{folder}")
        return [f"{folder}/{bucket}" for bucket in (self._root / folder).folder_names()]

    def _new_subfolder(self, name: str) -> str:
        folder = ManagedFolder(
            self.spark, f"{self._root}/{name}", f"v{self.version + 1}"
        )
        self._made.append(folder)
        return f"{name}/{folder.name}"


class Store:
    """A versioned output folder. If no path is given, a new folder is allocated under the shared root."""

    def __init__(self, spark: SparkSession, path: PathLike | None = None):
        self.spark = spark
        self.root = (
            allocate_folder(spark, "output") if path is None else Location(spark, path)
        )
        self._owner: str | None = None
        self._made: list[ManagedFolder] = []

    def owned_by(self, job: str) -> "Store":
        """Return this store bound to an incremental `job`. After its first commit, no other job may write here."""
        owned_store = copy(self)
        owned_store._owner = job
        owned_store._require_ownership(self._manifest())
        return owned_store

    def snapshot(self) -> Snapshot:
        """Return the latest committed version."""
        return Snapshot(self.spark, self.root, self._manifest())

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically if it succeeds. Its scratch tables are deleted either way."""
        manifest = self._manifest()
        self._require_ownership(manifest)
        if self._owner:
            manifest["notes"]["owner"] = self._owner
        transaction = Transaction(self.spark, self.root, manifest, self._made)
        with scratch_scope():
            yield transaction
            transaction.commit()

    def start_from(
        self, history_df: DataFrame, build_fn: Callable[[Transaction, Digest], None]
    ) -> None:
        """Bootstrap tables from `history_df` with `build_fn` on the first run. Later runs must pass the same data."""
        digest = compute_digest(history_df)
        stored_digest = self.snapshot().notes.get("started_from")
        if stored_digest is None:
            with self.transaction() as output:
                build_fn(output, digest)
                output.notes["started_from"] = digest
        elif Digest(*stored_digest) != digest:
            raise ValueError(
                f"The stored records have changed since {self.root} was started; use a new output folder"
            )

    def remove_superseded(self) -> None:
        """Delete the folders that were written through this instance and are no longer referenced."""
        unused = set(self.snapshot().unused_folders())
        for folder in self._made:
            if str(folder) in unused:
                folder.remove()

    def _require_ownership(self, manifest: dict) -> None:
        if (owner := manifest["notes"].get("owner")) not in (None, self._owner):
            raise RuntimeError(
                f"{self.root} belongs to the job that does the {owner}; give this one its own folder"
            )

    def _manifest(self) -> dict:
        def is_missing(version: int) -> bool:
            return not _manifest_path(self.root, version).exists()

        # Versions are contiguous, so exponential search finds the latest without listing a long stream's manifests.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if latest_version == 0:
            return {"version": 0, "notes": {}, "entries": {}}
        manifest = json.loads(_manifest_path(self.root, latest_version).read_bytes())
        if any(entry.get("changes") for entry in manifest["entries"].values()):
            raise RuntimeError(
                f"{self.root} holds change sets of an earlier release; run its job into a new folder"
            )
        return manifest


def _choose_bucket_count(n_rows: int) -> int:
    """Scale the bucket count with the square root of `n_rows`: 32 for 100,000 rows, and 4,096 for a billion."""
    return min(2 ** isqrt(n_rows // 128).bit_length(), MAX_TASKS)


def _bucket(key: Sequence[str], n_buckets: int) -> Column:
    """Return the hash bucket of the first key column. Where it is null, hash the full key to spread those rows."""
    return pmod(
        when(col(key[0]).isNotNull(), xxhash64(key[0])).otherwise(xxhash64(*key)),
        n_buckets,
    )


def _get_bucket_folders(entry: dict, buckets: Collection[int]) -> list[str]:
    names = {f"{_BUCKET_COLUMN}={bucket}" for bucket in buckets}
    return [folder for folder in entry["folders"] if folder.rpartition("/")[2] in names]


def _manifest_path(root: Location, version: int) -> Location:
    return root / f"_versions/{version:010d}.json"
