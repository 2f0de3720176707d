"""Listing, renaming and small-file I/O on any file system that Spark can access."""

import os
import shutil
import uuid
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import SparkSession

PathLike = str | os.PathLike

_LOCAL_FS_SCHEME = "file:"
_TRANSFER_BYTES = 2**22


class Location:
    """A path on a Hadoop-compatible file system: a local disk, HDFS or an object store."""

    def __init__(
        self, spark: SparkSession, path: PathLike, beside: "Location | None" = None
    ):
        """Resolve `path`, or reuse the file system of `beside` if given. `path` must then be fully qualified."""
        self._spark = spark
        if beside is not None:
            self._text = os.fspath(path)
            self._file_system = beside._file_system
            return
        hadoop_path = self._hadoop("fs.Path")(os.fspath(path))
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = file_system.makeQualified(hadoop_path).toString()
        # Use the raw local file system, since the default one writes a checksum file next to every file.
        self._file_system = (
            file_system.getRawFileSystem()
            if self._text.startswith(_LOCAL_FS_SCHEME)
            else file_system
        )

    def __str__(self) -> str:
        return self._text

    def __fspath__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(
            self._spark, f"{self._text.removesuffix('/')}/{name}", beside=self
        )

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self._spark, self._path.getParent().toString(), beside=self)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def file_names(self, glob: str = "*") -> list[str]:
        """Return the sorted names of the files directly inside this folder that match `glob`."""
        return sorted(
            entry.getPath().getName() for entry in self._entries(glob) if entry.isFile()
        )

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file directly inside this folder."""
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in self._entries("*")
            if entry.isFile()
        }

    def folder_names(self) -> list[str]:
        """Return the sorted names of this folder's immediate subfolders."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries("*")
            if entry.isDirectory()
        )

    def part_files(self) -> list["Location"]:
        """Return the part files that a single Spark job wrote to this folder, in partition order."""
        return [
            self / name
            for name in sorted(
                self.file_names("part-*"), key=lambda name: int(name.split("-")[1])
            )
        ]

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._path)
        try:
            return b"".join(iter(lambda: stream.readNBytes(_TRANSFER_BYTES), b""))
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create this file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
        temp_file = Location(
            self._spark, f"{self}.{uuid.uuid4().hex}.draft", beside=self
        )
        stream = self._file_system.create(temp_file._path, False)
        try:
            for start in range(0, len(content), _TRANSFER_BYTES):
                stream.write(content[start : start + _TRANSFER_BYTES])
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def uri(self) -> str:
        return self._path.toUri().toString()

    def is_mounted(self) -> bool:
        """Return whether this path is accessible through OS file APIs, as on a local disk or a network mount."""
        return self._text.startswith(_LOCAL_FS_SCHEME)

    def can_concatenate(self) -> bool:
        return self.is_mounted() or self._file_system.hasPathCapability(
            self._path, "fs.capability.paths.concat"
        )

    def set_modified(self, epoch_milliseconds: int) -> None:
        self._file_system.setTimes(self._path, epoch_milliseconds, -1)

    @staticmethod
    def concatenate(part_groups: Sequence[Sequence["Location"]]) -> list["Location"]:
        """Concatenate each group of part files into one file in the same folder. Each group needs its own folder.

        No data passes through the driver: HDFS relinks the blocks, and on a mount each part is copied by a task.
        """
        merged_files, copy_args = [], []
        for first, *rest in part_groups:
            merged_files.append(first)
            if rest and first.is_mounted():
                offsets = accumulate(
                    os.path.getsize(part._mounted_path) for part in (first, *rest)
                )
                copy_args += [
                    (part._mounted_path, first._mounted_path, offset)
                    for part, offset in zip(rest, offsets)
                ]
            elif rest:
                merged_files[-1] = first.parent / "whole"
                merged_files[-1]._link([first, *rest])

        def copy_at_offset(source: str, target: str, offset: int) -> None:
            with open(source, "rb") as source_file, open(target, "r+b") as target_file:
                target_file.seek(offset)
                shutil.copyfileobj(source_file, target_file)

        if copy_args:
            merged_files[0]._spark.sparkContext.parallelize(copy_args).foreach(
                lambda args: copy_at_offset(*args)
            )
        return merged_files

    @cached_property
    def _path(self):
        return self._hadoop("fs.Path")(self._text)

    @property
    def _mounted_path(self) -> str:
        return self._text.removeprefix(_LOCAL_FS_SCHEME)

    def _link(self, parts: Sequence["Location"]) -> None:
        paths = self._spark.sparkContext._gateway.new_array(
            self._hadoop("fs.Path"), len(parts)
        )
        for index, part in enumerate(parts):
            paths[index] = part._path
        self._file_system.create(self._path, False).close()
        self._file_system.concat(self._path, paths)

    def _entries(self, glob: str) -> list:
        if not self.exists():
            return []
        return list(
            self._file_system.listStatus(
                self._path, self._hadoop("fs.GlobFilter")(glob)
            )
        )

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.{class_name}")


class ManagedFolder(Location):
    """A folder with a newly generated unique name. Only these can be deleted, as they hold no pre-existing data."""

    def __init__(self, spark: SparkSession, parent: PathLike, label: str):
        super().__init__(spark, f"{os.fspath(parent)}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
