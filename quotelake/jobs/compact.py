"""Compact small raw files into a few line-delimited files per day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.raw_zone import (
    DAY_FOLDERS,
    ERRORS,
    RAW,
    folder_columns,
    read_lines,
    scan_files,
    split_files,
)


def compact(raw_files: DataFrame, target: str) -> DataFrame:
    """Compact files given as ``file_path``, ``delivery_date`` and ``content``; return daily counts.

    JSON objects are written unchanged to ``zone=raw``; fragments go to ``zone=errors`` with their source
    location. Shuffling whole files means a day's file count never grows, while a large day is still split
    across tasks. Daily partitions are overwritten, so the input must include all files for each day it covers.
    """
    records = split_files(
        raw_files.select("file_path", "delivery_date", "content").hint(
            "rebalance", "delivery_date"
        )
    )
    is_fragment = F.col("is_fragment")
    error_json = F.to_json(F.struct("file_path", "position", "text"))
    lines = records.select(
        F.when(is_fragment, error_json).otherwise(F.col("text")).alias("value"),
        F.when(is_fragment, ERRORS).otherwise(RAW).alias("zone"),
        *folder_columns("delivery_date", DAY_FOLDERS),
    )
    writer = lines.write.partitionBy("zone", *DAY_FOLDERS).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").text(target, compression="gzip")

    input_file_counts = raw_files.groupBy("delivery_date").agg(
        F.count("*").alias("files_in")
    )
    return input_file_counts.join(
        _read_daily_counts(raw_files.sparkSession, target), "delivery_date", "left"
    ).fillna(0)


def compact_folder(
    spark: SparkSession, source: str, target: str, since: date | None = None
) -> DataFrame:
    """Compact a raw zone by partition date, skipping dates before ``since``."""
    raw_files = scan_files(spark, source).withColumn(
        "delivery_date", F.make_date(*DAY_FOLDERS)
    )
    return compact(
        raw_files.filter(F.col("delivery_date") >= since) if since else raw_files,
        target,
    )


def _read_daily_counts(spark: SparkSession, target: str) -> DataFrame:
    is_record = F.col("zone") == RAW
    return (
        read_lines(spark, target, DAY_FOLDERS)
        .groupBy(F.make_date(*DAY_FOLDERS).alias("delivery_date"))
        .agg(
            F.count_if(is_record).alias("records"),
            F.sum(F.when(is_record, F.octet_length("value"))).alias("record_bytes"),
            F.count_if(~is_record).alias("fragments"),
            F.count_distinct(F.when(is_record, F.col("file"))).alias("files_out"),
        )
    )
