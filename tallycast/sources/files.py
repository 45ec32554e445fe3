"""Directory operations for any file system that Spark can write to."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

_COMMITS = "_commits"


class Folder:
    """A path with the Hadoop FileSystem operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._known_commit = 0

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _fs(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _hadoop_path(self, *parts: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            "/".join([self.path, *parts])
        )

    def child(self, *parts: str) -> "Folder":
        return Folder(self.spark, "/".join([self.path, *parts]))

    def temporary_child(self, name: str) -> "Folder":
        """Get or create a subdirectory. If created here, it is deleted on application exit."""
        path = self._hadoop_path(name)
        if not self._fs.exists(path):
            self._fs.mkdirs(path)
            self._fs.deleteOnExit(path)
        return self.child(name)

    @contextmanager
    def transient_child(self) -> Iterator["Folder"]:
        """Create a randomly named subdirectory and delete it when the block exits."""
        name = f"transient-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._hadoop_path(name))
        try:
            yield self.child(name)
        finally:
            self._fs.delete(self._hadoop_path(name), True)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match ``pattern``."""
        matches = self._fs.globStatus(self._hadoop_path(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def count_matches(self, pattern: str) -> int:
        return len(self._fs.globStatus(self._hadoop_path(pattern)) or [])

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._hadoop_path()).getLength()

    def stamp(self) -> tuple[int, int]:
        """Return the size and modification time, used to detect changes to this path."""
        return (
            self.size(),
            self._fs.getFileStatus(self._hadoop_path()).getModificationTime(),
        )

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Write a small JSON file via a temp file and rename, so readers never see partial data."""
        temp_path = self._hadoop_path(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._hadoop_path(name)):
            raise OSError(f"Could not create {self.path}/{name}")

    @contextmanager
    def new_write(
        self, kind: str, keeping: Sequence["Folder"] = ()
    ) -> Iterator["Folder"]:
        """Yield a new output directory, then commit it, superseding all writes except ``keeping``.

        Nothing is modified in place. A write becomes visible only once a numbered commit record
        lists it, so partial writes are never read and readers keep a consistent snapshot during
        a write. Concurrent writers are not supported.
        """
        commit_id = self._last_commit() + 1
        target = self.child(f"{commit_id:08d}-{kind}-{uuid.uuid4().hex[:8]}")
        yield target
        live_names = [write.name for write in (*keeping, target)]
        self.child(_COMMITS).write_json(f"{commit_id}.json", {"live": live_names})

    def live_writes(self) -> list["Folder"]:
        """Return the writes in the latest commit, oldest first, without a directory listing."""
        commit_id = self._last_commit()
        return self._live_after(commit_id) if commit_id else []

    def finished_writes(self) -> list["Folder"]:
        """Return all committed writes, including superseded ones, oldest first."""
        return [self._live_after(index + 1)[-1] for index in range(self._last_commit())]

    def _live_after(self, commit_id: int) -> list["Folder"]:
        return list(
            map(self.child, self.read_json(f"{_COMMITS}/{commit_id}.json")["live"])
        )

    def _last_commit(self) -> int:
        """Find the latest commit ID by exponential search, which relies on consecutive IDs."""
        last, step = self._known_commit, 1
        while step:
            if self.has(f"{_COMMITS}/{last + step}.json"):
                last, step = last + step, 2 * step
            else:
                step //= 2
        self._known_commit = last
        return last

    @property
    def write_number(self) -> int:
        """The commit ID in the name of a directory yielded by ``new_write``."""
        return int(self.name.partition("-")[0])
