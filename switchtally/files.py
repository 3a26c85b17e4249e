"""Directory listing and control file I/O on any file system that Spark supports."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the wildcard characters in a path, for readers that accept glob patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API; supports local, HDFS and object-store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._as_path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        root = self._as_path(str(path))
        self._system = root.getFileSystem(self._settings)
        self.root: str = self._system.makeQualified(root).toString().rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def exists(self, *parts: str) -> bool:
        return self._system.exists(self._as_path(self.path(*parts)))

    def create(self, *parts: str) -> None:
        self._system.mkdirs(self._as_path(self.path(*parts)))

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        self._system.deleteOnExit(self._as_path(self.path(name)))
        return self.path(name)

    @contextmanager
    def appearing_whole(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path, then rename it to the new folder ``name`` on success.

        The write is atomic for a stream watching the parent folder: it sees all the files or none.
        """
        target = self._as_path(self.path(name))
        temp_path = self._as_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        try:
            yield temp_path.toString()
            if self._system.exists(target) or not self._system.rename(
                temp_path, target
            ):
                raise OSError(
                    f"cannot create {self.path(name)}; is another application writing there?"
                )
        except Exception:
            self._system.delete(temp_path, True)
            raise

    def remove(self, *parts: str) -> None:
        """Delete a folder recursively. Use only on folders the caller created in this run."""
        path = self._as_path(self.path(*parts))
        self._system.delete(path, True)
        self._system.cancelDeleteOnExit(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the entries matching ``pattern`` as sorted paths relative to this folder."""
        matches = (
            self._system.globStatus(
                self._as_path(f"{escape_glob(self.root)}/{pattern}")
            )
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def size(self, *parts: str) -> int:
        """Return a folder's total size in bytes, including subfolders."""
        return self._system.getContentSummary(
            self._as_path(self.path(*parts))
        ).getLength()

    def hidden_folders(self, pattern: str = "*") -> list[str]:
        """Recursively list the folders that Spark's readers ignore, such as ``_resend`` or ``.old``.

        Only entries matching ``pattern`` are inspected, which avoids a JVM call per data file.
        """
        glob_filter = self._hadoop.GlobFilter(pattern)
        hidden = []
        pending = [self._as_path(self.root)] if self.exists() else []
        while pending:
            for entry in self._system.listStatus(pending.pop(), glob_filter):
                if entry.isDirectory():
                    pending.append(entry.getPath())
                    if re.fullmatch(r"(?s)\..*|_[^=]*", entry.getPath().getName()):
                        hidden.append(entry.getPath().toString())
        return sorted(hidden)

    def read_json(self, name: str) -> Any | None:
        """Read a JSON control file, returning None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._system.open(self._as_path(self.path(name)))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a JSON control file by renaming a temporary file, so readers never see a partial write."""
        target = self._as_path(self.path(name))
        temp_path = self._as_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._system.exists(target) and self._system.rename(temp_path, target):
            return
        # Only the slower FileContext API can overwrite an existing file in a single rename.
        rename = self._hadoop.Options.Rename
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            target.toUri(), self._settings
        )
        context.rename(temp_path, target, options)
