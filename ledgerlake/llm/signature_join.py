"""MinHash near-duplicates: signatures within a Hamming distance, found by an index over their chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.jaccard_join import Shingler, distinct_sets, link_sets, mixed
from ledgerlake.llm.meetings import close_pairs
from ledgerlake.session import checkpoint

WORDS = 4
CHUNKS = 10
CHUNK = 4
DISTANCE = 2 * CHUNKS - 1
FACTORS = mixed(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)
SHINGLES_AT_ONCE = 20_000


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of each of 40 minimum hashes; two sets agree in as many of them, on average, as they have of their union in common."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        np.minimum(least, (shingles[at:at + SHINGLES_AT_ONCE, None] * FACTORS).min(axis=0), out=least)
    return mixed(least).astype(np.uint16)


def chunk_buckets(signatures: np.ndarray) -> np.ndarray:
    """For each signature the buckets of its chunks, each with one of its four values left out in turn.

    Of signatures that differ in at most ``DISTANCE`` values, at least one of
    the ``CHUNKS`` chunks differs in one value or none, so they share a bucket.
    """
    chunks = signatures.reshape(len(signatures), CHUNKS, CHUNK).astype(np.int64)
    out = []
    for left_out in range(CHUNK):
        a, b, c = (chunks[:, :, i] for i in range(CHUNK) if i != left_out)
        out.append((((np.arange(CHUNKS) * CHUNK + left_out) << 48) | (a << 32) | (b << 16) | c))
    return np.concatenate(out, axis=1)


class Signatures:
    """Signatures that may belong to sets that are alike when they differ in at most ``DISTANCE`` values."""

    def __init__(self, rows: np.ndarray) -> None:
        self.values = np.ascontiguousarray(rows).view(np.uint16)

    def alike(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.values[a] != self.values[b]).sum(axis=1) <= DISTANCE

    def near(self, row: int) -> np.ndarray:
        return np.flatnonzero((self.values != self.values[row]).sum(axis=1) <= DISTANCE)


def signed_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each text's set: ``_id``, ``n_shingles``, ``_key`` (a digest of the set) and ``_point``, its signature."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(WORDS)
        for batch in batches:
            sizes, keys, points = [], [], []
            for found in shingler.stream(batch.column(1)):
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                points.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(points, pa.binary())],
                                             ["_id", "n_shingles", "_key", "_point"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(signed, "_id long, n_shingles long, _key binary, _point binary")


def with_buckets(classes: DataFrame) -> DataFrame:
    """Add ``_buckets`` (:func:`chunk_buckets`) to ``_id`` and ``_point``."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
            buckets = chunk_buckets(points)
            ends = pa.array(np.arange(len(buckets) + 1) * buckets.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(buckets.ravel()))], ["_id", "_point", "_buckets"])

    return classes.select("_id", "_point").mapInArrow(placed, "_id long, _point binary, _buckets array<long>")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link texts whose sets of four-word shingles are alike; return ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Words are what ASCII white space separates, with A to Z in lower case; a
    text with fewer than four is one shingle.  Two texts link when their sets
    have at least 80 % of their union in common.  ``component_id`` is the
    smallest id that links reach, and the row with that id is ``kept``.

    All pairs whose signatures differ in at most 19 of 40 values are found and
    verified on the full sets.  Of pairs with exactly 80 % in common one in
    46,000 lies beyond that distance, of those with 85 % one in five million.

    Null and empty texts have no shingles, link with nothing and stay.  A null
    id keeps a null ``component_id`` and stays.  Rows that repeat an id are one
    document with all their links.  Extra columns are ignored.  An empty table
    gives an empty result.
    """
    sets = checkpoint(signed_sets(docs, id_col, text_col))
    classes = distinct_sets(sets)
    close = close_pairs(checkpoint(with_buckets(classes)), Signatures)
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    return link_sets(texts, sets, classes, close, WORDS).select(
        F.col("_id").alias(id_col), "n_shingles", "component_id", F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"))
