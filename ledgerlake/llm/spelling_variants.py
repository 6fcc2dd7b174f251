"""Spelling variants: words one edit apart, found by comparing blocks of padded words by common prefix and suffix."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.spread import join_spread
from ledgerlake.session import checkpoint

LETTERS = r"[A-Za-zÀ-ÿ]+"
GROUP_ROWS = 8192
CELLS = 4096
ROWS_AT_ONCE = 50_000


def count_words(texts: DataFrame, text_col: str = "text", letters: int = 7, times: int = 2) -> DataFrame:
    """Words of at least so many letters that occur at least so many times: ``word``, ``n``; only A to Z are lower-cased."""
    runs = texts.filter(F.length(text_col) >= letters).select(F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))).alias("run"))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return (runs.filter(F.length("run") >= letters).groupBy(lower.alias("word")).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= times))


def in_groups(words: DataFrame) -> DataFrame:
    """Place each word where it meets all words one edit away, once each.

    If the longer of two such words has L letters, they have L - 1 in common
    at both ends together, so the first or the last half of L is equal.  A
    word is the longer or the shorter one, hence four groups.  A group of more
    than ``GROUP_ROWS`` is dealt into parts, and every two parts meet.
    """
    places = []
    for longer in (F.length("word"), F.length("word") + 1):
        half = F.floor(longer / 2).cast("int")
        places += [F.struct(longer.alias("size"), F.lit(side).alias("last"), F.xxhash64(longer, F.lit(side), part).alias("group"))
                   for side, part in ((False, F.left("word", half)), (True, F.right("word", half)))]
    placed = words.select("word", "n", F.explode(F.array(*places)).alias("at")).select("word", "n", "at.*")
    large = checkpoint(placed.groupBy("group").agg(F.ceil(2 * F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("parts")).filter("parts > 2"))
    dealt = join_spread(placed, large, ["group"], "word").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    return (dealt.select("*", own.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
            .select("word", "n", "size", "last", F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")).alias("group"),
                    F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part")).alias("part")))


def shared_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters each row of ``a`` has in common with the start of each row of ``b``; zeros end a word."""
    same = np.ones((len(a), len(b)), bool)
    total = np.zeros(same.shape, np.int32)
    for x, y in zip(a.T, b.T, strict=False):
        same &= (x[:, None] == y) & (x > 0)[:, None]
        total += same
    return total


class Block:
    """Some words of like length as matrices of letters, from the front and from the back."""

    def __init__(self, words: list[bytes], columns: dict[str, np.ndarray], rows: slice) -> None:
        self.first = rows.start
        self.front, self.back = (np.array(w).view(np.uint8).reshape(len(w), -1) for w in (words[rows], [w[::-1] for w in words[rows]]))
        self.lengths = np.array([len(w) for w in words[rows]])
        self.size, self.last, self.group, self.part = (columns[c][rows] for c in ("size", "last", "group", "part"))

    def near(self, other: Block) -> tuple[np.ndarray, np.ndarray]:
        """Rows of this and the other block that are one edit apart and meet here."""
        longer = np.maximum(self.lengths[:, None], other.lengths)
        meet = (self.group[:, None] == other.group) & (longer == self.size[:, None])
        meet &= (self.part[:, None] != other.part) | (self.part < 0)[:, None]
        if self is other:
            meet &= np.tri(len(self.lengths), k=-1, dtype=bool)
        if not meet.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        prefix = shared_prefix(self.front, other.front)
        meet &= (prefix + shared_prefix(self.back, other.back) >= longer - 1) & ((prefix < longer // 2) == self.last[:, None])
        a, b = np.nonzero(meet)
        return a + self.first, b + other.first


def best_neighbours(table: pa.Table) -> pa.RecordBatch:
    """For each word with a near one in ``table``: how many, and the most frequent, the first in order of those equally frequent."""
    names = table["word"].to_pylist()
    words = [w.encode("latin-1") for w in names]
    columns = {c: table[c].to_numpy() for c in ("n", "size", "last", "group", "part")}
    sizes, groups = columns["size"].astype(np.int64), columns["group"]
    cut = np.flatnonzero(np.diff(np.cumsum(sizes) // CELLS) + np.diff(np.frexp(sizes)[1])) + 1
    edges = [0, *cut.tolist(), len(words)]
    blocks = [Block(words, columns, slice(a, b)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    pairs = []
    for i, block in enumerate(blocks):
        for other in blocks[i:]:
            if other is not block and other.group[0] != block.group[-1]:
                break
            pairs.append(block.near(other))
    a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
    a, b = np.r_[a, b], np.r_[b, a]
    _, rank = np.unique(np.array(words, object), return_inverse=True)
    order = np.lexsort((rank[b], -columns["n"][b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.r_[True, np.diff(a) > 0][:len(a)])
    return pa.RecordBatch.from_arrays(
        [pa.array([names[i] for i in a[first]], pa.string()), pa.array(np.diff(np.r_[first, len(a)]), pa.int64()),
         pa.array(columns["n"][b[first]], pa.int64()), pa.array([names[i] for i in b[first]], pa.string())],
        ["word", "n_near", "form_n", "form"])


def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each group; rows come sorted by size and group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) > ROWS_AT_ONCE:
            table = pa.Table.from_batches(held)
            groups = table["group"].to_numpy()
            whole = int(np.flatnonzero(groups != groups[-1])[-1:].sum()) + 1 if groups[0] != groups[-1] else 0
            if whole:
                yield best_neighbours(table.slice(0, whole))
            held = table.slice(whole).to_batches()
    if sum(b.num_rows for b in held):
        yield best_neighbours(pa.Table.from_batches(held))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to the end, twice as far in each round: ``word``, ``root``."""
    roots = checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = checkpoint(roots.join(onward, "root", "left"))
        if further.filter("next is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(texts: DataFrame, text_col: str = "text", letters: int = 7, times: int = 2, ratio: int = 10) -> DataFrame:
    """Group rare spellings with the frequent word one edit away: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are the runs of Latin letters of all whole texts, see
    :func:`count_words`.  Two are near when one inserted, deleted or replaced
    letter makes them equal.  ``form`` is the most frequent near word (of those
    equally frequent the first in code-point order) if it occurs at least
    ``ratio`` times as often as the word, which occurs ``n`` times; else null.
    ``root`` is where following the forms ends: the word itself without a form.

    Null and empty texts hold no words.  Repeated rows count again.  Extra
    columns are ignored.  An empty table gives an empty result.
    """
    words = checkpoint(count_words(texts, text_col, letters, times))
    found = (in_groups(words).repartition("group").sortWithinPartitions("size", "group")
             .mapInArrow(compare_groups, "word string, n_near long, form_n long, form string"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    judged = checkpoint(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.form")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n")))
    return judged.join(last_forms(judged.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
