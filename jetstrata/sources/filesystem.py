"""File system operations on any storage Spark supports: local disk, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory."""

    name: str
    path: str
    is_folder: bool


class Storage:
    """A Hadoop FileSystem wrapper that uses the Spark session's credentials and configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Resolve `path` to its Hadoop `FileSystem` and `Path` objects."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def entry(self, path: str) -> FileEntry:
        """Return the entry for the file or directory at `path`."""
        fs, hadoop_path = self._locate_existing(path)
        return _to_file_entry(fs.getFileStatus(hadoop_path))

    def entries(self, directory: str) -> list[FileEntry]:
        """List a directory sorted by name, excluding names Spark treats as hidden (`_x`, `.x`)."""
        return sorted(self._visible_entries(directory))

    def any_entry(self, directory: str) -> FileEntry | None:
        """Return any visible entry, or None, without listing the whole directory."""
        return next(self._visible_entries(directory), None)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist."""
        fs, target_path = self.locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. Fails if `path` already exists."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def _visible_entries(self, directory: str) -> Iterator[FileEntry]:
        fs, hadoop_path = self._locate_existing(directory)
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            entry = _to_file_entry(statuses.next())
            if not entry.name.startswith(("_", ".")):
                yield entry

    def _locate_existing(self, path: str) -> tuple[JavaObject, JavaObject]:
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        return fs, hadoop_path


def _to_file_entry(status: JavaObject) -> FileEntry:
    path = status.getPath().toString()
    return FileEntry(path.rpartition("/")[2], path, status.isDirectory())
