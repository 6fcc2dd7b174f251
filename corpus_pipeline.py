"""From raw documents to packed training sequences: filters, de-duplication and packing, one after the other.

Each stage takes the documents that the one before kept and the folder of
tables, from which it may learn; all but the last return documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.byte_windows import UNKNOWN, fit_languages, held_out, predict_languages
from ledgerlake.llm.exact_copies import exact_copies, first_row, numbered
from ledgerlake.llm.jaccard_join import near_duplicates
from ledgerlake.llm.queries import TOXIC_FROM, documents, tokenizer_file, toxicity_model
from ledgerlake.llm.string_kernel import score_toxicity
from ledgerlake.llm.vector_packing import pack_texts
from ledgerlake.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    scored = score_toxicity(docs.withColumnRenamed("score", "_own_score"), toxicity_model(spark, sf_dir))
    return scored.filter(F.col("score") < TOXIC_FROM).drop("score").withColumnRenamed("_own_score", "score")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a text in a language; with no labels to learn languages from, those without a letter."""
    network = fit_languages(documents(spark, sf_dir).filter(~held_out("doc_id")))
    if network is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(docs.select("text", F.struct("*").alias("_doc")), network)
    return found.filter(F.col("lang_pred") != UNKNOWN).select("_doc.*")


def told_apart(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents in ``_doc`` with a number of their own in ``_row``, and what the copy stages compare."""
    rows = numbered(docs.select(F.struct("*").alias("_doc")))
    return rows, rows.select("_row", "_doc.doc_id", "_doc.text")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group with equal texts."""
    rows, texts = told_apart(docs)
    return rows.join(exact_copies(texts, row_col="_row").filter("kept").select("_row"), "_row", "left_semi").select("_doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group with nearly equal texts: one with the smallest id."""
    rows, texts = told_apart(docs)
    kept = (near_duplicates(texts, "_row").join(texts.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(first_row("doc_id").alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select("_doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written to the shared scratch folder and reread."""
    docs = documents(spark, sf_dir)
    folder = scratch_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
