"""Hadoop file system helpers and storage for small JSON documents: reports, manifests and pointers."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from slatemill.errors import ArtifactExistsError

Document = dict[str, Any]


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Make ``path`` absolute so that it can be persisted and resolved from any working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        path if hadoop_path.isAbsolute() else fs.makeQualified(hadoop_path).toString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def get_file_signatures(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the size and modification time of every file at or under ``path``, keyed by full path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    signatures = {}
    while files.hasNext():
        status = files.next()
        signatures[status.getPath().toString()] = (
            f"{status.getLen()} bytes at {status.getModificationTime()}"
        )
    return signatures


def list_subfolder_names(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def read_document(spark: SparkSession, path: str) -> Document:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_document(spark: SparkSession, path: str, document: Document) -> None:
    """Create ``path`` by writing a temporary file and renaming it, so readers never see a partial write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise ArtifactExistsError(f"{path} was written by another job")


class VersionLog:
    """An append-only log of versioned documents in one folder, where the highest version is current.

    It serves as both an atomically updated pointer and an audit trail of its previous values.
    It supports a single writer and any number of concurrent readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def size(self) -> int:
        return count_glob_matches(self.spark, f"{self.folder}/[0-9]*.json")

    def append(self, document: Document) -> int:
        """Append ``document`` and return its 1-based version number."""
        version = self.size() + 1
        self.write(version, document)
        return version

    def write(self, version: int, document: Document) -> None:
        """Write ``document`` as the next ``version``, failing if that version already exists.

        This detects an accidental second writer but is not a lock: on a local disk or an object store, two
        simultaneous writers can both succeed.
        """
        write_document(self.spark, self._path(version), document)

    def read(self, version: int) -> Document:
        return read_document(self.spark, self._path(version))

    def latest(self) -> Document | None:
        version = self.size()
        return self.read(version) if version else None

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:08d}.json"
