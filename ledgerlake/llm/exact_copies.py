"""Exact de-duplication by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.spread import join_spread
from ledgerlake.session import checkpoint

SPACES = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 256


def normalised(text: Column | str) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), SPACES, " ")


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number of their own in ``_row``, written once so that it stays the same in every later read."""
    return checkpoint(docs.withColumn("_row", F.monotonically_increasing_id()))


def first_row(id_col: str) -> Column:
    """Of a group's :func:`numbered` rows the one with the smallest id, as ``_id`` and ``_row``; null ids come last."""
    return F.min(F.struct(F.col(id_col).isNull().alias("_none"), F.col(id_col).alias("_id"), "_row"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """Group equal texts; return ``id_col``, ``keep_id``, ``group_size`` and ``kept`` for every row.

    Texts are equal when their :func:`normalised` forms are.  One scan takes
    each text's length and prefix hash.  Only rows whose length occurs twice
    keep their prefix hash as a key, and only rows whose length and prefix
    both occur twice have their whole text read again and hashed.  Of equal
    texts exactly one row stays, one with the smallest id.

    Null and empty texts are equal to each other.  A row with a null id stays
    only when no equal text has an id.  Ids may repeat, with equal or other
    texts: each row counts by itself.  ``row_col`` names a column that tells
    the rows apart (:func:`numbered`) and is returned too; without it they are
    numbered here.  Other columns are ignored.  An empty table gives an empty
    result.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), *([F.col(row_col).alias("_row")] if row_col else []))
    if not row_col:
        rows = numbered(rows)
    keys = checkpoint(rows.select("_row", "_id", normalised("_text").alias("_text"))
                      .select("_row", "_id", F.length("_text").alias("_len"),
                              F.xxhash64(F.substring("_text", 1, PREFIX_CHARS)).alias("_prefix")))
    lengths = keys.groupBy("_len").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_len")
    same_length = join_spread(keys, lengths, ["_len"], "_row", "inner")
    prefixes = (same_length.groupBy("_len", "_prefix").agg(F.count(F.lit(1)).alias("n"))
                .filter("n > 1").select("_len", "_prefix"))
    survivors = join_spread(keys, prefixes, ["_len", "_prefix"], "_row", "inner").select("_row")

    hashed = checkpoint(rows.join(survivors, "_row", "left_semi")
                        .select("_row", "_id", F.unhex(F.sha2(normalised("_text"), 256)).alias("_hash")))
    groups = (hashed.groupBy("_hash").agg(first_row("_id").alias("first"), F.count(F.lit(1)).alias("group_size"))
              .filter("group_size > 1").select("_hash", "group_size", F.col("first._id").alias("keep_id"),
                                               F.col("first._row").alias("_keep")))
    copies = join_spread(hashed, groups, ["_hash"], "_row", "inner").select("_row", "keep_id", "_keep", "group_size")
    return keys.join(copies, "_row", "left").select(
        *([F.col("_row").alias(row_col)] if row_col else []), F.col("_id").alias(id_col),
        F.coalesce("keep_id", "_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_row") == F.col("_keep"), F.lit(True)).alias("kept"))
