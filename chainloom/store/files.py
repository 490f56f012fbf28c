"""File operations that Spark's writers do not provide, for any Hadoop file system."""

import json
import uuid

from pyspark.sql import SparkSession

# Folders are read only after their write has completed, so _SUCCESS markers are not needed.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class ConcurrentCommitError(RuntimeError):
    """Raised when a commit is not published because another writer committed first."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if missing and return its fully qualified path, as Spark resolves it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths that match a glob pattern, sorted by path."""
    return [status.getPath().getName() for status in _glob(spark, pattern)]


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, or ``None``."""
    matches = _glob(spark, pattern)
    return matches[-1].getPath().toString() if matches else None


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. ``target`` must not exist, but its parent folder must."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"{source} could not become {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a commit record, into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class ManagedFolder:
    """A folder with a unique random name. These are the only paths this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def move(self, path: str) -> None:
        """Publish the folder by moving it to ``path``, which must not exist."""
        rename(self._spark, self.path, path)
        self.path = path

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


class CommitLog:
    """A folder of versioned JSON commit records. The latest one defines the active data files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{path}/_commits"
        self._seen = 0

    def latest(self) -> dict | None:
        """Return the latest commit record, or ``None`` if nothing has been committed.

        Versions are contiguous, so the latest is found by exponential search. The folder is listed
        only if its earliest records have been deleted.
        """
        version, step = self._seen, 1
        while step:
            if exists(self._spark, self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen = version
        path = self._path(version)
        if not exists(self._spark, path):
            path = last_match(self._spark, f"{self._folder}/*.json")
        return json.loads(read_bytes(self._spark, path)) if path else None

    def publish(self, version: int, record: dict) -> None:
        """Publish a commit record with a single rename, failing if its version already exists."""
        temp_path = f"{self._path(version)}.{uuid.uuid4().hex}.draft"
        content = json.dumps({"version": version, **record}, indent=1).encode()
        write_bytes(self._spark, temp_path, content)
        try:
            rename(self._spark, temp_path, self._path(version))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self._folder} already has version {version}"
            ) from error

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
