"""Directory and small-file operations on any file system accessible to the Spark session."""

from __future__ import annotations

import json
from contextlib import closing
from functools import cached_property
from os import PathLike
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A path on HDFS, object storage or local disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str | PathLike | StoragePath) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._parent: StoragePath | None = None

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        child = StoragePath(self.spark, f"{self._text}/{name}")
        child._parent = self
        return child

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark readers do not expand them."""
        return "".join(
            f"\\{char}" if char in "\\*?[]{}" else char for char in self._text
        )

    def absolute(self) -> StoragePath:
        """Return the fully qualified path, for use by other applications."""
        return StoragePath(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding Spark's hidden files."""
        statuses = self._file_system.listStatus(self._path) if self.exists() else []
        if len(statuses) == 0:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths as one string, "{dir/a,dir/b}", to avoid several JVM calls per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        names = f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def rename_to(self, target: StoragePath) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} was written by another run")
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_json(self) -> Any:
        with closing(self._file_system.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())

    def create_json(self, value: Any) -> None:
        """Atomically create a JSON file by writing a temporary file and renaming it."""
        parent_dir = self._parent or StoragePath(
            self.spark, self._text.rpartition("/")[0]
        )
        temp_path = parent_dir / f"_{uuid4().hex}"
        with closing(self._file_system.create(temp_path._path, False)) as stream:
            stream.write(json.dumps(value).encode())
        temp_path.rename_to(self)

    @cached_property
    def _path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self) -> Any:
        if self._parent is not None:
            return self._parent._file_system
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)


class ManagedFolder(StoragePath):
    """A directory with a unique random name. This is the only kind of path the library deletes.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, parent: StoragePath, prefix: str) -> None:
        super().__init__(parent.spark, parent / f"{prefix}-{uuid4().hex}")
        self._parent = parent

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def remove_when_application_ends(self) -> None:
        self.make_folder()
        self._file_system.deleteOnExit(self._path)
