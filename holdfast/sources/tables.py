"""Batch and streaming readers for Parquet input tables, and writers for output tables."""

import logging
import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.small_tables import create_local_df
from holdfast.schemas import BIGINT, INPUT_SCHEMAS, STRING, enforce_schema, build_schema
from holdfast.sources import files

logger = logging.getLogger(__name__)

FILE_LISTING_SCHEMA = build_schema(path=STRING, length=BIGINT, modified=BIGINT)

# Approximate micro-batch input size per core, so a backlog is processed incrementally.
BATCH_BYTES_PER_CORE = 128 * 2**20


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    path = get_table_path(data_dir, name)
    files.require_exists(spark, path)
    return enforce_schema(spark.read.parquet(path), INPUT_SCHEMAS[name], name)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the current files in a directory without reading their contents."""
    files.require_exists(spark, path)
    listing = spark.read.format("binaryFile").load(path)
    return listing.select(
        "path", "length", F.unix_millis("modificationTime").alias("modified")
    )


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the current files of an input table."""
    return list_files(spark, get_table_path(data_dir, name))


def compute_table_fingerprint(
    spark: SparkSession, data_dir: str, name: str
) -> int | None:
    """Hash an input table's file metadata to detect added, modified or removed files."""
    listing = list_table_files(spark, data_dir, name)
    return listing.agg(F.bit_xor(F.xxhash64(*listing.columns))).first()[0]


def get_escaped_paths(listing: DataFrame) -> list[str]:
    """Return the listed paths with glob characters escaped, so readers treat them literally."""
    # Safe to collect: Spark holds as many paths in driver memory to plan any scan of these files.
    return [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path)
        for row in listing.select("path").collect()
    ]


def read_files(listing: DataFrame, name: str) -> DataFrame:
    """Read a subset of an input table's files, given as rows from ``list_table_files``."""
    spark = listing.sparkSession
    schema = INPUT_SCHEMAS[name]
    paths = get_escaped_paths(listing)
    if not paths:
        return create_local_df(spark, [], schema)
    return enforce_schema(spark.read.parquet(*paths), schema, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    files.require_exists(spark, get_table_path(data_dir, name))
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(get_table_path(data_dir, "{" + name + "}"))


def overwrite_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in ``output_dir`` and read it back."""
    path = files.join(output_dir, name)
    files.require_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    logger.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_date_partitions(
    df: DataFrame, path: str, date_col: str, dates: Collection[date]
) -> DataFrame:
    """Overwrite the given dates of a table partitioned by ``date_col`` and read them back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(date_col).parquet(path)
    # Dynamic overwrite only replaces partitions that receive rows, so clear empty dates explicitly.
    written_dates = {row[date_col] for row in df.select(date_col).distinct().collect()}
    partition_paths = {day: files.join(path, f"{date_col}={day}") for day in dates}
    for day in partition_paths.keys() - written_dates:
        df.drop(date_col).limit(0).write.mode("overwrite").parquet(partition_paths[day])
    reader = df.sparkSession.read.schema(df.schema).option("basePath", path)
    return reader.parquet(*partition_paths.values()).select(*df.columns)
