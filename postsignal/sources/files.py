"""Small-file I/O and directory listings using the session's Hadoop FileSystem API."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_path_segment(text: str) -> str:
    """Escape ``text`` as a single path segment that is neither hidden nor a glob. Distinct inputs never collide."""
    return (
        re.sub(r"[^\w-]|^_", lambda match: f"~{ord(match[0]):x}~", text, flags=re.ASCII)
        or "~"
    )


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, independent of the working directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        path if hadoop_path.isAbsolute() else fs.makeQualified(hadoop_path).toString()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, for readers that do not know the session's default file system."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches at least one file or directory."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch the listing in one Py4J call instead of several per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    names = (path.rpartition("/")[2] for path in listing.split("\n"))
    return sorted(name for name in names if name and not name.startswith((".", "_")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, qualify_path(spark, target)
    )
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Fail without overwriting if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def write_json_lines(spark: SparkSession, path: str, documents: Iterable[Any]) -> None:
    write_bytes(
        spark,
        path,
        "".join(f"{json.dumps(document)}\n" for document in documents).encode(),
    )


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))
