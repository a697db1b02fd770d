"""Read raw files and file listings as DataFrames: source CSVs, checkpoints, lake data files and commit logs."""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    split,
)

from ordermill.model.tables import CHECKPOINT_FILES, LAKE_FILES, ORDER_CSV_LINES
from ordermill.sources.filesystem import Folder
from ordermill.sources.workspace import materialize


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all text files at ``path``, with per-file line numbers.

    A large file is read in blocks by multiple tasks. Lines are numbered within each block, and then offset
    by the number of lines in the file's preceding blocks.
    """
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    lines_df = materialize(lines_df, "csv-lines")
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_name",
            "block",
            (F.sum("lines").over(cumulative_window) - col("last_position")).alias(
                "shift"
            ),
        )
    )
    numbered_df = lines_df.join(offsets_df, ["file_name", "block"]).withColumn(
        "line_no", expr("position + shift")
    )
    return ORDER_CSV_LINES.conform(numbered_df)


def _read_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Return one row per file under ``path``. Files are opened only if ``file_text`` is used."""
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup="true", **options)
        .load(path)
    )
    return files_df.select(
        regexp_replace("path", "^[^/]*:(//[^/]*)?", "").alias("file_path"),
        col("modificationTime").alias("modified_at"),
        col("length").alias("size_bytes"),
        col("content").cast("string").alias("file_text"),
    )


def read_checkpoint_files(
    spark: SparkSession, checkpoint_root: str, site: str
) -> DataFrame:
    """Read the offset files of every query checkpointed in a subfolder of ``checkpoint_root``."""
    path_parts = split("file_path", "/")
    files_df = _read_files(spark, f"{checkpoint_root}/*/offsets").withColumns(
        {
            "site": lit(site),
            "query_name": element_at(path_parts, -3),
            "file_name": element_at(path_parts, -1),
        }
    )
    return CHECKPOINT_FILES.conform(files_df)


def read_lake_files(spark: SparkSession, lake_path: str) -> DataFrame:
    """List every data file in a lake, committed or not. Executors read only the last four bytes of each."""
    # Arrow uses the s3 scheme in place of Hadoop's s3a and s3n.
    fs_uri = re.sub("^s3[an]:", "s3:", Folder(spark, lake_path).file_system())

    def read_tail_bytes(path: str) -> bytes:
        fs, file_path = FileSystem.from_uri(fs_uri + quote(path))
        with fs.open_input_file(file_path) as file:
            return file.read_at(4, max(file.size() - 4, 0))

    @arrow_udf("binary")
    def read_tail_bytes_udf(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_tail_bytes, paths.to_pylist()), pa.binary())

    files_df = _read_files(
        spark, f"{lake_path}/event_date=*", pathGlobFilter="*.parquet"
    )
    return LAKE_FILES.conform(
        files_df.withColumn("tail_bytes", read_tail_bytes_udf("file_path"))
    )


def read_commit_log(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read the commit log of a streaming file sink, with one ``file_text`` row per line.

    Spark hides ``_spark_metadata`` from all DataFrame readers, so it is read as an RDD.
    """
    lines_rdd = spark.sparkContext.textFile(f"{lake_path}/_spark_metadata/*")
    return spark.createDataFrame(lines_rdd, "string").toDF("file_text")
