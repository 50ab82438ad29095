"""Directory operations on any Hadoop-compatible file system: HDFS, object storage or local disk."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

_own_folders: dict[str, "OwnFolder"] = {}


class FileSignature(NamedTuple):
    """File or directory metadata used for change detection."""

    n_files: int
    n_bytes: int
    modified: int


@dataclass(frozen=True)
class Folder:
    """A file system path that may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM; iterating from Python costs three Py4J calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._hadoop_path)
        )
        listing = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def signature(self) -> FileSignature:
        summary = self._file_system.getContentSummary(self._hadoop_path)
        status = self._file_system.getFileStatus(self._hadoop_path)
        return FileSignature(
            summary.getFileCount(), summary.getLength(), status.getModificationTime()
        )

    def touch(self, name: str) -> None:
        """Create an empty marker file in this directory."""
        self._file_system.createNewFile((self / name)._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_entries(self, names: Iterable[str], target: "Folder") -> None:
        """Move entries into ``target`` with one rename each. The names must not already exist there."""
        target.create()
        for name in names:
            source = self._hadoop_path.suffix(f"/{name}")
            destination = target._hadoop_path.suffix(f"/{name}")
            if not self._file_system.rename(source, destination):
                raise OSError(
                    f"could not move {name} from {self.path} to {target.path}"
                )

    def create_own(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory owned by this process."""
        subfolder = OwnFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)
        subfolder.create()
        _own_folders[subfolder.path] = subfolder
        return subfolder

    def as_own(self) -> "OwnFolder | None":
        """Return this directory as a deletable ``OwnFolder`` if this process created it with ``create_own``."""
        return _own_folders.get(self.path)

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Folder):
    """A directory created by this process with ``create_own``. The process only deletes directories it owns."""

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self._file_system.delete(self._hadoop_path, True)
        _own_folders.pop(self.path, None)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)
