"""Batch and streaming readers with fixed schemas.

A table lives in a folder as ``<name>.parquet`` (a file or a folder of parts).
Streams read the same paths and pick up new part files that land there, a plain file
stream in the order of their times.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyline.schemas import TABLE_SCHEMAS

FILES_PER_BATCH = 64


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a file stream over ``folder``.

    Input are ``<name>.parquet`` and ``<name>-*.parquet`` in the folder, each a
    file or a folder of parts.  A micro-batch takes ``max_files_per_trigger``
    files at most (default: 64), which bounds what one batch holds.
    """
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", int(max_files_per_trigger or FILES_PER_BATCH))
        .parquet(_stream_path(folder, name))
    )


def stream_file_names(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The ``path`` of every file of table ``name`` as a stream, without its content."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return spark.readStream.format("binaryFile").schema(schema).load(_stream_path(folder, name)).select("path")


def _stream_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{{{name},{name}-*}}.parquet")
