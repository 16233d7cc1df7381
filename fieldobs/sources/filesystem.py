"""Small-file I/O and directory listings via the Hadoop FileSystem API, supporting any path that Spark can read."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count, islice

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMPLETION_RECORD = "_finished.json"

# Name prefixes of the entries that Spark and the jobs create in a complete or partially written output directory.
_OUTPUT_ENTRY = re.compile(
    rf"\.*(part-|\w+=|_SUCCESS|_temporary|spark-staging-|_draft-|{COMPLETION_RECORD})"
)

# Number of entries to sample when detecting a directory's format.
_TELLING_ENTRIES = 50


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def file_stamp(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's size and modification time, or None if the path is not a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    return sorted(_iter_entry_names(spark, folder))


def count_numbered_files(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Count files numbered consecutively from 0, using binary search to avoid a full listing."""

    def is_missing(index: int) -> bool:
        return not exists(spark, path_of(index))

    upper_bound = next(filter(is_missing, (2**exponent - 1 for exponent in count())))
    return bisect_left(range(upper_bound), True, key=is_missing)


def sample_entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return enough non-hidden entry names to detect a directory's format and layout."""
    visible_names = (
        name
        for name in _iter_entry_names(spark, path)
        if not name.startswith((".", "_"))
    )
    return list(islice(visible_names, _TELLING_ENTRIES))


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path or any of its sampled entries has a .parquet extension."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(name.endswith(".parquet") for name in sample_entry_names(spark, path))


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but previous job output, so that a mistyped path can't cause data loss."""
    for name in _iter_entry_names(spark, path):
        if not _OUTPUT_ENTRY.match(name):
            raise FileExistsError(
                f"Not replacing {path}: {name} is no part of an earlier output"
            )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 file, which may be compressed with any codec that Spark supports."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    java_io = spark._jvm.java.io
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file, creating parent directories if needed."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new text file atomically, so that readers never see a partial write."""
    with publishing(spark, path) as staging_path:
        write_text(spark, staging_path, text)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path for a new file or directory, and rename it to ``path`` on success."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(
            f"{path} exists already; is another run writing to the same place?"
        )
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    yield staging_path
    if not fs.rename(_get_fs_and_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"Could not publish {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def _iter_entry_names(spark: SparkSession, path: str) -> Iterator[str]:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        yield from (status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
