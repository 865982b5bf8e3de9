"""Basic file operations on the Hadoop file system that Spark resolves for a path.

`discard` is the only place where the library deletes anything, and it only deletes paths that
this run generated with `unique_path`, or their direct children.
"""

import posixpath
import uuid

from pyspark.sql import SparkSession

from veilframe.errors import StorageError

_generated_paths: set[str] = set()


def unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path under `parent` and register it as safe to delete."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _generated_paths.add(path)
    return path


def staging_path(target: str) -> str:
    """Return a unique sibling path of `target`, underscore-prefixed so Spark's readers skip it."""
    parent, name = posixpath.split(target.rstrip("/"))
    return unique_path(parent or ".", f"_{name}")


class FileSystem:
    """A wrapper around the Hadoop file system that holds `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise StorageError(f"'{target}' exists already or cannot be written")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file atomically by staging it and then renaming it."""
        temp_path = staging_path(path)
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.move(temp_path, path)
        finally:
            self.discard(temp_path)

    def discard(self, path: str) -> bool:
        """Delete a path generated by this run, or its direct child. Return True on success."""
        if not _generated_paths & {path, posixpath.dirname(path)} or path.endswith(
            ".."
        ):
            return False
        self._system.delete(self._path(path), True)
        return not self.exists(path)
