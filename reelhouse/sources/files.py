"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it is independent of the working directory."""
    file_system, target = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(target).toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a qualified path. Unlike the Hadoop API, this works on executors."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, target = resolve_hadoop_path(spark, folder)
    if not file_system.exists(target):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(target)
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = resolve_hadoop_path(spark, path)
    return file_system.exists(target)


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, target = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(target)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, target = resolve_hadoop_path(spark, path)
    stream = file_system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    file_system, target = resolve_hadoop_path(spark, destination)
    if file_system.exists(target):
        raise FileExistsError(destination)
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], target):
        raise OSError(f"could not rename {source} to {destination}")


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, so readers never see a partial write. Never overwrites an existing file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    file_system, target = resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(target, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)
