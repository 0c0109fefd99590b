"""File utilities for any Hadoop-compatible file system."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from copy import copy
from typing import NamedTuple

from pyspark.sql import SparkSession

from cohortlens.runtime import new_scratch_path


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._new("org.apache.hadoop.fs.Path", path)
        self._system = self._path.getFileSystem(self._settings)

    def _new(self, java_class: str, *args):
        return getattr(self._jvm, java_class)(*args)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the scheme, without percent-encoding."""
        return self._system.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The absolute URI, percent-encoded."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    @property
    def scan_uri(self) -> str:
        """The URI as reported by a file scan in ``_metadata.file_path``."""
        return self._new("org.apache.hadoop.fs.Path", self.absolute).toUri().toString()

    def files(self) -> list["File"]:
        """Recursively list the files at this path, including hidden files, sorted by path."""
        files = []
        for status in self._system.listStatus(self._path):
            entry = copy(self)
            entry._path = status.getPath()
            name = entry._path.getName()
            if status.isDirectory():
                files += [
                    file._replace(path=f"{name}/{file.path}") for file in entry.files()
                ]
            else:
                files.append(
                    File(name, status.getLen(), status.getModificationTime(), entry)
                )
        return sorted(files, key=lambda file: file.path)

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories, or an empty list if the path does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(
            status.getPath().getName() for status in entries if status.isDirectory()
        )

    def signature(self) -> str:
        """Hash the path and its files' names, sizes and modification times for change detection."""
        metadata = [
            self.absolute,
            *((file.path, file.size, file.modified) for file in self.files()),
        ]
        return hashlib.sha1(repr(metadata).encode()).hexdigest()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_line(self) -> str:
        """Read the first line of an optionally compressed text file, stripping any byte order mark."""
        codec = self._new(
            "org.apache.hadoop.io.compress.CompressionCodecFactory", self._settings
        ).getCodec(self._path)
        with closing(self._system.open(self._path)) as stream:
            reader = self._new(
                "java.io.InputStreamReader",
                codec.createInputStream(stream) if codec else stream,
                "UTF-8",
            )
            return (
                self._new("java.io.BufferedReader", reader).readLine() or ""
            ).removeprefix("\N{BYTE ORDER MARK}")

    def create(self, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path)) as stream:
            stream.write(text.encode())
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self.uri}")

    def move_into(self, folder: "Location") -> None:
        """Move this file into a directory on the same file system, creating the directory if needed."""
        self._system.mkdirs(folder._path)
        if not self._system.rename(
            self._path, folder._path.suffix(f"/{self._path.getName()}")
        ):
            raise OSError(f"could not move {self.uri} to {folder.uri}")


class File(NamedTuple):
    """A file's path relative to the listed directory, size in bytes and modification time."""

    path: str
    size: int
    modified: int
    location: Location


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``FileNotFoundError`` with ``description`` in the message."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"no {description} at {path}")
    return path


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique scratch directory on shared storage for intermediate tables, and delete it on exit."""
    folder = Location(spark, new_scratch_path(spark, "work"))
    folder._system.mkdirs(folder._path)
    try:
        yield folder.absolute
    finally:
        folder._system.delete(folder._path, True)
