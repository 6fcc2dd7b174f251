"""Lempel-Ziv phrase fingerprints: what a compressor would learn from a text, as a minimum-hash signature."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNATURE = 128
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
RANGES_PER_PARTITION = 4


def grow(phrases: dict[str, None], rest: str, text: str) -> str:
    """Parse ``text`` on into ``phrases``; ``rest`` is the unfinished phrase so far, the new one is returned.

    Each phrase is the shortest string that is not in the dictionary yet.
    """
    word = rest
    for char in text:
        word += char
        if word not in phrases:
            phrases[word] = None
            word = ""
    return word


class Hasher:
    """Hashes of consecutive phrases of a text, from one running sum over its characters."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def reserve(self, size: int) -> None:
        if size > len(self.powers):
            size = max(size, 2 * len(self.powers))
            factors = np.full(size, BASE)
            factors[0] = 1
            self.powers = np.multiply.accumulate(factors)
            factors[1:] = INVERSE
            self.inverses = np.multiply.accumulate(factors)

    def signature(self, text: str, lengths: np.ndarray) -> np.ndarray:
        """The ``SIGNATURE`` smallest hashes of the phrases with these ``lengths``, which ``text`` begins with."""
        if not len(lengths):
            return np.zeros(0, np.uint32)
        ends = np.cumsum(lengths)
        size = int(ends[-1])
        self.reserve(size)
        codes = np.frombuffer(text[:size].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        sums = np.cumsum(codes * self.powers[:size])
        upto = sums[ends - 1]
        value = np.diff(upto, prepend=np.uint64(0)) * self.inverses[ends - lengths]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return np.unique((value >> np.uint64(32)).astype(np.uint32))[:SIGNATURE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases among all phrases of both texts: 1 for two empty texts."""
    both = np.union1d(a, b)[:SIGNATURE]
    if not len(both):
        return 1.0
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def as_text(signature: np.ndarray) -> str:
    return base64.b64encode(signature.astype("<u4").tobytes()).decode()


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text; null counts as empty."""
    phrases: dict[str, None] = {}
    grow(phrases, "", text or "")
    return as_text(Hasher().signature(text or "", np.fromiter(map(len, phrases), np.int64, len(phrases))))


def limits_below(value: Column, limits: Column, most: int) -> Column:
    """How many of the ascending ``limits``, at most ``most``, are below a value, by halving; 0 for null."""
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(max(1, most.bit_length())))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(limits, at + step - 1) < value, at + step).otherwise(at))


def in_ranges(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Sort rows by descending id within ranges of ids, each range followed by a copy of the row that comes next.

    The columns are ``_range``, ``_copy``, the id and the text.  After the
    row with the smallest id comes a copy of the one with the largest.  There
    are a few ranges for each shuffle partition, however many rows there are;
    their limits and one row per range are all that the driver or a broadcast
    holds.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions")) * RANGES_PER_PARTITION
    cuts = docs.agg(F.percentile_approx(id_col, [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] or []
    limits = F.array(*map(F.lit, sorted(set(cuts)))) if cuts else F.array().cast("array<long>")
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    placed = rows.withColumn("_range", limits_below(F.col("_id"), limits, len(cuts)))
    tops = [(r["_range"], r["top"]) for r in placed.groupBy("_range").agg(F.max("_id").alias("top")).collect()
            if r["top"] is not None]
    tops.sort()
    after = [(top, above) for (_, top), (above, _) in zip(tops, [*tops[1:], (tops[0][0], None)] if tops else [])]
    heads = F.broadcast(spark.createDataFrame(after, "_id long, _above int"))
    copied = placed.join(heads, "_id", "left")
    places = F.array_compact(F.array(
        F.struct(F.col("_range").alias("_range"), F.lit(False).alias("_copy")),
        F.when(F.col("_above").isNotNull(), F.struct(F.col("_above").alias("_range"), F.lit(True).alias("_copy")))))
    return (copied.select("_id", "_text", F.explode(places).alias("p")).select("p._range", "p._copy", "_id", "_text")
            .repartition("_range")
            .sortWithinPartitions("_range", "_copy", F.desc_nulls_last("_id"), F.xxhash64("_text")))


def compare_with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text, its edited form and its likeness to both that and the next text."""
    hasher = Hasher()
    held = None
    out: list[tuple] = []

    def signed(text: str, phrases: dict[str, None]) -> np.ndarray:
        return hasher.signature(text, np.fromiter(map(len, phrases), np.int64, len(phrases)))

    def finished(row: tuple, following: str, following_signature: np.ndarray) -> tuple:
        doc_id, text, phrases, rest, cut, own = row
        edited = text[:cut] + following[:len(text) - cut]
        grow(phrases, rest, edited[cut:])
        changed = signed(edited, phrases)
        return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), as_text(own),
                as_text(changed), likeness(own, changed), likeness(own, following_signature))

    for batch in batches:
        for span, copy, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = text or ""
            cut = len(text) - len(text) // 3
            kept: dict[str, None] = {}
            rest = grow(kept, "", text[:cut])
            phrases = kept.copy()  # the edited text begins with the same phrases
            grow(phrases, rest, text[cut:])
            own = signed(text, phrases)
            if held is not None and held[0] == span:
                out.append(finished(held[1], text, own))
            held = None if copy else (span, (doc_id, text, kept, rest, cut, own))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), ARROW_TYPES, strict=True)], NAMES)
            out = []


NAMES = ["_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
ARROW_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
SCHEMA = ("_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and its edited form, and say how alike they are.

    A text is parsed into Lempel-Ziv phrases; the smallest hashes of its
    phrase set are its fingerprint, and the share of common smallest hashes
    estimates the share of common phrases.  The edited form has the last
    third replaced by as many characters from the start of the next text in
    descending id order (after the last: the first).

    Null counts as the empty text; two empty texts are alike (1), an empty
    one and another are not (0).  Equal texts have equal fingerprints.  Rows
    that repeat an id follow each other, in an order set by their texts; null
    ids come last.  Extra columns are ignored.  An empty table gives an empty
    result.
    """
    return in_ranges(docs, id_col, text_col).mapInArrow(compare_with_edits, SCHEMA).withColumnRenamed("_id", id_col)
