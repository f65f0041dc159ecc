"""Directory listings and small metadata files, accessed through Spark's Hadoop FileSystem API."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from holdfast.errors import HoldfastError, MissingInputError


def join(base_path: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, made_by: str | None = None) -> None:
    """Raise if the path does not exist, naming the upstream job ``made_by`` if given."""
    if not exists(spark, path):
        hint = f"; run {made_by} first" if made_by else ""
        raise MissingInputError(f"{path} does not exist{hint}")


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path exists and contains anything other than previous Spark output."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    _, spark_output_glob = _get_fs_and_path(
        spark, join(path, "{part-*,_SUCCESS,_temporary}")
    )
    if len(fs.globStatus(spark_output_glob) or []) < len(fs.listStatus(hadoop_path)):
        raise HoldfastError(
            f"{path} holds other files than earlier output; choose another folder"
        )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Create or overwrite a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON file. Return ``None`` if it is missing or invalid, e.g. a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
