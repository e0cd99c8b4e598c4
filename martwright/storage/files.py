"""File listing, renaming and small metadata file I/O on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return base_name(self.path)


def base_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def is_hidden(name: str) -> bool:
    """Check whether Spark's file scans may skip a file or directory with this name."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def build_viewfs_alias(uri: str) -> tuple[str, dict[str, str]]:
    """Return a non-hidden alias URI for a file, and the reader options that define it.

    The alias is a Hadoop ViewFs link, so nothing is written and tasks read the original file.
    """
    mount_table = f"alias-{uuid5(NAMESPACE_URL, uri).hex}"
    link_name = "file" + re.sub(r"[^A-Za-z0-9.]", "-", base_name(uri))
    options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{link_name}": uri,
        # Otherwise each ViewFs instance would open its own client for the underlying file system.
        "fs.viewfs.enable.inner.cache": "false",
    }
    return f"viewfs://{mount_table}/{link_name}", options


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified `path` as a percent-encoded URI, as Spark reports it."""
        return self._path(self.qualified(path)).toUri().toString()

    def same_as(self, other: "FileSystem") -> bool:
        return self._hadoop.getUri().equals(other._hadoop.getUri())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def entries(self, directory: str) -> Iterator[FileEntry]:
        if not self.exists(directory):
            raise FileNotFoundError(f"{directory} does not exist")
        for status in self._hadoop.listStatus(self._path(directory)):
            yield FileEntry(
                status.getPath().toString(), status.isDirectory(), status.getLen()
            )

    def walk(self, directory: str) -> Iterator[FileEntry]:
        """Recursively yield the files under `directory`."""
        for entry in self.entries(directory):
            yield from self.walk(entry.path) if entry.is_folder else [entry]

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._hadoop.mkdirs(self._path(target).getParent())
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def remove_folder(self, directory: str) -> None:
        self._hadoop.delete(self._path(directory), True)

    def create(self, path: str, content: bytes) -> None:
        """Write a new small file; an existing one is never overwritten."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(content)

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def first_line(self, path: str) -> tuple[int, str] | None:
        """Return the index and text of the first non-empty line, stripping any byte order mark."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            stream_reader = getattr(self._jvm, "java.io.InputStreamReader")(
                stream, "UTF-8"
            )
            reader = getattr(self._jvm, "java.io.BufferedReader")(stream_reader)
            for index, line in enumerate(iter(reader.readLine, None)):
                if text := line.removeprefix("\ufeff"):
                    return index, text
        return None
