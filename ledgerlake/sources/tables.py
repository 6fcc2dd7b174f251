"""Parquet readers for the input tables.

Every reader selects its columns explicitly so that the Parquet scan reads
only what the query needs; filters applied later are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import STAGED_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_card_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged feed rows: the 20 feed columns plus the file each row came in."""
    return read_table(spark, data_dir, "card_feed", STAGED_COLUMNS)


def read_terminal_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "terminal_versions", [
        "terminal_key", "terminal_id", "terminal_type", "terminal_city",
        "terminal_address", "start_dt", "end_dt"])


def read_client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "client_versions", [
        "client_key", "client_id", "last_name", "first_name", "patronymic",
        "date_of_birth", "passport_num", "passport_valid_to", "phone", "start_dt", "end_dt"])


def read_case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_outcomes", [
        "case_id", "trans_id", "card_num", "opened_at", "closed_at", "outcome", "channel", "note"])


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines", ["source_file", "line_no", "line"])
