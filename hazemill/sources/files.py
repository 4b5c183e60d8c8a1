"""Directory listings and small marker files on any Hadoop-compatible file system."""

import copy
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def is_data_name(name: str) -> bool:
    """Return whether Spark treats a file or folder with this name as data rather than hidden."""
    return not name.startswith(("_", "."))


class Folder:
    """A path on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_of = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_of(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Folder":
        """Return the child file or folder with the given name."""
        child = copy.copy(self)
        child.path, child._root = f"{self.path}/{name}", self._path_of(self._root, name)
        return child

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def address(self) -> tuple[str, str]:
        """Return the host and absolute path, normalized so equivalent locations compare equal."""
        parts = urlparse(self._files.makeQualified(self._root).toUri().toString())
        return parts.netloc, f"{parts.path.rstrip('/')}/"

    def holds_any(self, uris: Iterable[str]) -> bool:
        host, path = self.address()
        return any(
            uri.netloc == host and uri.path.startswith(path)
            for uri in map(urlparse, uris)
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def file_names(self) -> Iterator[str]:
        """Yield file names from a lazy, recursive listing."""
        entries = self._files.listFiles(self._root, True)
        while entries.hasNext():
            yield entries.next().getPath().getName()

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._files.getContentSummary(self._root).getLength()

    def modified(self) -> int:
        return self._files.getFileStatus(self._root).getModificationTime()

    def make(self) -> None:
        self._files.mkdirs(self._root)

    def rename(self, target: "Folder") -> None:
        if not self._files.rename(self._root, target._root):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def move(self, subfolders: Iterable[str], target: "Folder") -> None:
        """Move subfolders into `target`, merging them with existing subfolders of the same name."""
        target.make()
        existing_names = set(target.names())
        for name in subfolders:
            if name in existing_names:
                for file_name in (self / name).names():
                    (self / name / file_name).rename(target / name / file_name)
            else:
                (self / name).rename(target / name)

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so a crash cannot leave it partially written."""
        self._files.create(self._path_of(self._root, name), True).close()

    def write_json(self, name: str, content: Any) -> None:
        stream = self._files.create(self._path_of(self._root, name), True)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read a file written by `write_json`, or return None if it is missing or truncated."""
        path = self._path_of(self._root, name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(
                self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            )
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def temporary(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_path = self._path_of(self._root, name)
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return f"{self.path}/{name}"

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a staging subfolder, yield its name, and delete it on success.

        On failure the subfolder is kept so that a later run can recover from it.
        """
        name = uuid.uuid4().hex
        staging_path = self._path_of(self._root, name)
        self._files.mkdirs(staging_path)
        yield name
        self._files.delete(staging_path, True)
