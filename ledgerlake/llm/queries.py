"""Corpus jobs over a folder of tables: each takes the session and the folder and returns a row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.byte_windows import fit_languages, held_out, predict_languages
from ledgerlake.llm.exact_copies import exact_copies, normalised, numbered
from ledgerlake.llm.jaccard_join import near_duplicates
from ledgerlake.llm.link_trust import judge_urls
from ledgerlake.llm.phrase_fingerprint import fingerprint_edits
from ledgerlake.llm.piece_merges import encode_and_decode
from ledgerlake.llm.signature_join import near_copies
from ledgerlake.llm.string_kernel import KernelMachine, fit_toxicity, score_toxicity
from ledgerlake.llm.token_files import round_trip
from ledgerlake.llm.vector_packing import pack_texts

TOXIC_FROM = 0.7
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def phrase_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all texts and of edited forms, with their likeness."""
    return fingerprint_edits(documents(spark, sf_dir))


def toxicity_model(spark: SparkSession, sf_dir: str) -> KernelMachine:
    """Train on the labelled documents that aren't held out."""
    labels = (spark.read.parquet(f"{sf_dir}/labels.parquet").filter("toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).filter(~held_out("doc_id")))
    return fit_toxicity(documents(spark, sf_dir), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is toxic, and the verdict."""
    scored = score_toxicity(documents(spark, sf_dir).select("doc_id", "text"), toxicity_model(spark, sf_dir))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    return pack_texts(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents' token ids written to ORC files and read back."""
    return round_trip(documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents linked by four fifths of their five-word shingles."""
    return near_duplicates(documents(spark, sf_dir))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents linked by four fifths of their four-word shingles, and which one of each group stays."""
    return near_copies(documents(spark, sf_dir))


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with equal texts but for white space, and the digest of each text."""
    docs = numbered(documents(spark, sf_dir).select("doc_id", "text"))
    digests = docs.select("_row", F.sha2(normalised("text"), 256).alias("text_sha256"))
    return (exact_copies(docs, row_col="_row").join(digests, "_row")
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded to SentencePiece ids and decoded again."""
    return encode_and_decode(documents(spark, sf_dir), tokenizer_file("piece_bpe_32k.model"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from those that aren't held out."""
    docs = documents(spark, sf_dir)
    network = fit_languages(docs.filter(~held_out("doc_id")))
    return predict_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rules or by its host's links."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), URL_RULES)
