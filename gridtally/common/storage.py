"""File operations that Spark's readers and writers lack, on any Hadoop file system."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

# Exceptions raised when a single path cannot be read or written.
FILE_ERRORS = (OSError, Py4JJavaError, IllegalArgumentException)

# Folders and small files that this process created and is therefore allowed to delete.
_OWN_PATHS: set[str] = set()


class FileInfo(NamedTuple):
    """A file's full path and its size in bytes."""

    path: str
    size: int


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def describe_error(error: Exception) -> str:
    """Format an exception's type and message as a single line."""
    cause = getattr(error, "java_exception", None)
    message = cause.toString() if cause else f"{type(error).__name__}: {error}"
    return " ".join(message.partition("\n")[0].split())


def parent_folder(prefix: str) -> str:
    """Return the parent folder of a path or path prefix."""
    return posixpath.dirname(prefix) or "."


def to_arrow_uri(qualified_path: str) -> str:
    """Convert a Hadoop path to a PyArrow URI, since Python tasks cannot use the Hadoop API."""
    return quote(re.sub(r"\As3a:", "s3:", qualified_path), safe=":/@=")


def _checksum_path(file: Path) -> Path:
    return file.with_name(f".{file.name}.crc")


def _replace_atomically(source: Path, target: Path) -> None:
    """Replace a file atomically, which Hadoop cannot do on a mounted file system."""
    checksum_file = _checksum_path(target)
    if checksum_file.exists():
        # Hadoop would verify the new file against the stale checksum, but ignores an empty one.
        checksum_file.write_bytes(b"")
    target.parent.mkdir(parents=True, exist_ok=True)
    source.replace(target)


class Storage:
    """File system client that uses a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.Path

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None for a path on HDFS or in an object store."""
        scheme, _, local_path = (
            path if ":/" in path else self.qualify(path)
        ).partition(":")
        return local_path if scheme == "file" else None

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at this path."""
        if local_path := self.mounted_path(path):
            return os.path.exists(local_path)
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        if local_path := self.mounted_path(path):
            return (
                Path(local_path).stat().st_size if Path(local_path).exists() else None
            )
        return next(
            (file_info.size for file_info in self.match(literal_pattern(path))), None
        )

    def match(self, pattern: str) -> list[FileInfo]:
        """Return the entries matching a glob pattern, sorted by path."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path) or []
        return sorted(
            FileInfo(status.getPath().toString(), status.getLen())
            for status in statuses
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sorted order that matches a glob pattern, or None."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path)
        return statuses[-1].getPath().toString() if statuses else None

    def would_read(self, pattern: str, path: str) -> bool:
        """Return whether a glob matches a path or its parent folder, even if neither exists yet."""
        path_parts = self.qualify(path).split("/")

        def matches_path(glob_parts: list[str]) -> bool:
            return len(path_parts) - len(glob_parts) in (0, 1) and all(
                self._hadoop.GlobPattern(glob).matches(part)
                for glob, part in zip(glob_parts, path_parts)
            )

        expansions = self._hadoop.GlobExpander.expand(pattern)
        return any(
            matches_path(self.qualify(expansion).split("/")) for expansion in expansions
        )

    def read(self, path: str, length: int | None = None) -> bytes:
        """Read a small file in full, or the first ``length`` bytes of a file of any size."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(
                stream.readAllBytes() if length is None else stream.readNBytes(length)
            )

    def require_readable(self, path: str) -> None:
        """Check that a file is readable by reading its first byte, propagating any error.

        A mounted file is read through Hadoop only if a direct read fails or returns nothing, it
        has a checksum file, or its path contains a colon, which Hadoop may reject.
        """
        if (local_path := self.mounted_path(path)) and ":" not in local_path:
            with suppress(OSError), open(local_path, "rb") as stream:
                if stream.read(1) and not _checksum_path(Path(local_path)).exists():
                    return
        self.read(path, 1)

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(f"{parent_folder(path)}/_draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(content)
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)
        _OWN_PATHS.add(path)

    def move(self, source: str, target: str) -> None:
        """Rename a file, atomically overwriting any existing file at ``target``."""
        if local_path := self.mounted_path(target):
            _replace_atomically(Path(self.mounted_path(source)), Path(local_path))
            return
        fs, target_path = self._locate(target)
        source_path = self._path(source)
        if fs.isDirectory(target_path):
            raise IsADirectoryError(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path):
            rename_enum = getattr(self._hadoop, "Options$Rename")
            context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
            context.rename(
                source_path,
                target_path,
                self._array(rename_enum, [rename_enum.OVERWRITE]),
            )
        elif not fs.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")

    def joins_in_place(self, path: str) -> bool:
        """Return whether the file system can concatenate files without copying, as HDFS can."""
        fs, hadoop_path = self._locate(path)
        return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate non-empty sibling part files into ``target``. Requires ``joins_in_place``."""
        fs, hadoop_path = self._locate(target)
        fs.create(hadoop_path, False).close()
        fs.concat(
            hadoop_path, self._array(self._path, [self._path(part) for part in parts])
        )

    def new_folder(self, parent: str, label: str) -> str:
        """Create a folder that persists unless it is deleted with ``remove_own``."""
        return self._new_folder(parent, label)[1].toString()

    def remove_own(self, path: str) -> bool:
        """Delete a path this process made with ``new_folder`` or ``create``, or its direct child.

        Other paths are left untouched. Returns whether the path was deleted.
        """
        if path not in _OWN_PATHS and parent_folder(path) not in _OWN_PATHS:
            return False
        _OWN_PATHS.discard(path)
        fs, hadoop_path = self._locate(path)
        return fs.delete(hadoop_path, True)

    def session_folder(self, parent: str, label: str) -> str:
        """Create a folder that is deleted when the application exits."""
        fs, folder = self._new_folder(parent, label)
        fs.deleteOnExit(folder)
        return folder.toString()

    @contextmanager
    def temporary_folder(
        self, parent: str, label: str, keep_on_error: bool = False
    ) -> Iterator[str]:
        """Create a folder that is deleted when the ``with`` block exits."""
        folder = self.new_folder(parent, label)
        keep_folder = keep_on_error
        try:
            yield folder
            keep_folder = False
        finally:
            if not keep_folder:
                self.remove_own(folder)

    def _new_folder(self, parent: str, label: str):
        fs, folder = self._locate(f"{parent}/{label}-{uuid.uuid4().hex}")
        if not fs.mkdirs(folder):
            raise OSError(f"could not make {folder.toString()}")
        folder = fs.makeQualified(folder)
        _OWN_PATHS.add(folder.toString())
        return fs, folder

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _array(self, element_class, items: Sequence):
        array = self._gateway.new_array(element_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
