"""Helpers for listing directories and accessing small text files on any file system configured in Spark."""

import io
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Writer option that enables the _SUCCESS marker on clusters that disable it by default.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+.*|\w+=.*|_SUCCESS|_temporary|__magic.*|\..*\.crc|\.spark-staging.*"
)


@dataclass(frozen=True, order=True)
class FileEntry:
    name: str
    path: str
    is_folder: bool
    size: int
    modified: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def require_no_partial_write(spark: SparkSession, path: str) -> None:
    """Raise if a Spark write to the table is in progress or was interrupted.

    A missing ``_SUCCESS`` marker alone is not an error, because other tools never write one.
    """
    if exists(spark, f"{path}/_temporary") and not is_write_complete(spark, path):
        raise FileNotFoundError(f"the table at {path} was not written to its end")


def _list_statuses(spark: SparkSession, path: str) -> list:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        list(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else []
    )


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, a file's own name, or an empty list if the path does not exist."""
    return sorted(status.getPath().getName() for status in _list_statuses(spark, path))


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """Return the same entries as ``list_names``, with their file metadata."""
    return sorted(
        FileEntry(
            status.getPath().getName(),
            status.getPath().toString(),
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime(),
        )
        for status in _list_statuses(spark, path)
    )


def is_hidden(name: str) -> bool:
    """Return whether the name denotes a hidden file, such as a marker, checksum or macOS ``._*`` sidecar file."""
    return name.startswith((".", "_"))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list a table's data file paths in name order. ``path`` may be a single file or a directory."""
    visible = (
        entry for entry in list_entries(spark, path) if not is_hidden(entry.name)
    )
    return [
        file
        for entry in visible
        for file in (
            list_data_files(spark, entry.path) if entry.is_folder else [entry.path]
        )
    ]


def total_size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes under a path, expanding globs as Spark's readers do."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary directory that this run has just created for deletion when the application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class _JvmStream(io.RawIOBase):
    def __init__(self, stream) -> None:
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = self._stream.readNBytes(len(buffer))
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


def open_bytes(spark: SparkSession, path: str) -> io.BufferedReader:
    """Open a binary stream for reading the start of a file, decompressing it according to its extension."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    return io.BufferedReader(
        _JvmStream(codec.createInputStream(stream) if codec else stream)
    )


def require_replaceable(
    spark: SparkSession, path: str, own: Collection[str] = ()
) -> None:
    """Raise if the path holds anything but previous output: Spark part files, partitions, markers or ``own`` names."""
    for name in list_names(spark, path):
        if not (name in own or _SPARK_OUTPUT_PATTERN.fullmatch(name)):
            raise FileExistsError(
                f"not replacing {path}: {name} is not part of an earlier output"
            )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and return a DataFrame that reads it back."""
    require_replaceable(df.sparkSession, path)
    df.write.options(**MARK_SUCCESS).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
