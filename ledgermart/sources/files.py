"""I/O for small control files (manifests, table metadata, journals) on any Hadoop file system."""

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

_BACKUP_SUFFIX = ".previous"


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    file_system, hadoop_path = resolve_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    content = _read(spark, path)
    if content is None:
        raise FileNotFoundError(f"Missing file: {path}")
    return content.decode()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON control file, creating its folder if needed.

    Overwriting truncates the file first, so the previous content is backed up alongside it.
    Readers fall back to the backup during a write or after an interrupted one.
    """
    if previous_content := _read(spark, path):
        _write(spark, path + _BACKUP_SUFFIX, previous_content)
    _write(spark, path, json.dumps(content, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Return the last fully written content of a JSON control file, or None if there is none."""
    content = _read(spark, path)
    if content == b"":
        content = _read(spark, path + _BACKUP_SUFFIX)
    return json.loads(content) if content else None


def _write(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def _read(spark: SparkSession, path: str) -> bytes | None:
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())
