"""N-gram Jaccard join: texts with a rare shingle in common are searched by an R-tree over shingle counts, then verified."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.meetings import close_pairs
from ledgerlake.llm.spread import join_spread, runs
from ledgerlake.operators.components import connected_components
from ledgerlake.session import checkpoint

WORDS = 5
LIKE = 80  # per cent of the union
SKETCH = 1 << 20
GROUPS = 128
FULL = 255
FANOUT = 16
GROUP_WEIGHT = 4_000_000
TEXT_WEIGHT = 256
CHARS_AT_ONCE = 2_000_000

BASE = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Shingler:
    """Sets of shingles of so many words as sorted 64-bit hashes."""

    def __init__(self, words: int) -> None:
        self.words = words
        self.up = self.down = np.zeros(0, np.uint64)

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        """One set per text: its distinct runs of ``words`` words, or all its words as one when there are fewer."""
        parts = [t.encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b" ".join([*parts, b""]) or b" ", np.uint8)
        if len(data) > len(self.up):
            size = max(len(data), CHARS_AT_ONCE)
            self.up, self.down = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
        blank = SPACE[data]
        edge = np.flatnonzero(np.diff(np.r_[True, blank]))
        starts, ends = edge[::2], edge[1::2]
        sums = np.r_[np.uint64(0), np.cumsum((LOWER[data] + np.uint64(1)) * self.up[:len(data)])]
        words = mixed((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
        runs = np.zeros(max(0, len(words) - self.words + 1), np.uint64)
        for k in range(self.words):
            runs = mixed(runs + words[k:len(words) - self.words + 1 + k] + np.uint64(k)) if len(runs) else runs
        firsts = np.searchsorted(starts, np.r_[0, np.cumsum([len(p) + 1 for p in parts])])
        out = []
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            if b - a >= self.words:
                found = np.sort(runs[a:b - self.words + 1])
                out.append(found[np.r_[True, found[1:] != found[:-1]]])
            elif b > a:
                few = hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest()
                out.append(np.frombuffer(few, np.uint64))
            else:
                out.append(np.zeros(0, np.uint64))
        return out

    def stream(self, texts: pa.Array) -> Iterator[np.ndarray]:
        part: list[str] = []
        size = 0
        for text in texts:
            part.append(text.as_py() or "")
            size += len(part[-1])
            if size > CHARS_AT_ONCE // 4:
                yield from self.sets(part)
                part, size = [], 0
        if part:
            yield from self.sets(part)


def bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def shingle_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How many texts have shingles in each of ``SKETCH`` buckets: one array of fixed size for any corpus."""
    parts = 64
    width = SKETCH // parts

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, total = Shingler(WORDS), np.zeros(SKETCH, np.uint32)
        for batch in batches:
            for found in shingler.stream(batch.column(0)):
                np.add.at(total, bucket(found), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(parts)), pa.array([total[i * width:(i + 1) * width].tobytes() for i in range(parts)])], ["part", "counts"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["part", "counts"])

    schema = "part long, counts binary"
    rows = docs.select(text_col).mapInArrow(counted, schema).repartition("part").mapInArrow(added, schema).collect()
    total = np.zeros(SKETCH, np.uint32)
    for part, counts in rows:
        total[part * width:(part + 1) * width] = np.frombuffer(counts, np.uint32)
    return total


def rare_shingles(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each text's set: ``_id``, ``n_shingles``, ``_key`` (a digest of the set), ``_rare`` and ``_point`` (:func:`packed_counts`).

    ``_rare`` holds the set's rarest shingles, as many as it may lack in a set
    that is alike, and one more: two sets that are alike have one of them in
    common.  Any order that is the same for all texts would do; that of
    :func:`shingle_counts` keeps common passages out.
    """
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, text_col))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(WORDS)
        for batch in batches:
            sizes, keys, rare, points = [], [], [], []
            for found in shingler.stream(batch.column(1)):
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                lacks = len(found) - -(-LIKE * len(found) // 100)
                order = np.argsort(counts.value[bucket(found)], kind="stable")[:lacks + 1]
                rare.append(found[order].view(np.int64))
                points.append(packed_counts(found))
            ends = np.r_[0, np.cumsum([len(r) for r in rare])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rare) if rare else [], pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists,
                                              pa.array(points, pa.binary())], ["_id", "n_shingles", "_key", "_rare", "_point"])

    return docs.select(id_col, text_col).mapInArrow(described, "_id long, n_shingles long, _key binary, _rare array<long>, _point binary")


class CountTree:
    """A packed R-tree over points of shingle counts by hash group.

    The shingles of two sets that fall in one group number at most the smaller
    of both counts, so the sum of coordinate minima bounds the overlap.  For a
    box the largest coordinates and the smallest set size are taken.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.levels = [(points, sizes)]
        while len(self.levels[-1][1]) > FANOUT:
            high, least = self.levels[-1]
            at = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(high, at), np.minimum.reduceat(least, at)))

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Indexes of the points whose sets may be alike."""
        found = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            found = found[self.may_match(depth, found, point, size)]
            if depth:
                found = (found[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                found = found[found < len(self.levels[depth - 1][1])]
        return found

    def may_match(self, depth: int, nodes: np.ndarray, points: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        high, least = self.levels[depth]
        overlap = np.minimum(high[nodes], points).sum(axis=1)
        return (100 + LIKE) * overlap >= LIKE * (least[nodes] + sizes)


def group_counts(shingles: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """How many shingles of a set fall in each of ``groups`` groups, a power of two."""
    return np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)


def packed_counts(shingles: np.ndarray) -> bytes:
    """The size of a set and its group counts in a byte each, for :class:`CountPoints`."""
    return np.uint32(len(shingles)).tobytes() + np.minimum(group_counts(shingles), FULL).astype(np.uint8).tobytes()


class CountPoints:
    """An R-tree over the packed counts of the sets in a bucket; a full byte stands for any larger count."""

    def __init__(self, rows: np.ndarray) -> None:
        self.sizes = np.ascontiguousarray(rows[:, :4]).view("<u4")[:, 0].astype(np.int64)
        self.counts = rows[:, 4:].astype(np.int32)
        self.counts[self.counts == FULL] = 1 << 20
        self.order = np.argsort(self.sizes, kind="stable")
        self.tree = CountTree(self.counts[self.order], self.sizes[self.order])
        self.places = np.argsort(self.order)

    def alike(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.tree.may_match(0, self.places[a], self.counts[b], self.sizes[b])

    def near(self, row: int) -> np.ndarray:
        return self.order[self.tree.search(self.counts[row], self.sizes[row])]


def linked(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of alike sets that join all sets connected by likeness, one pair for each join.

    Counts in more groups, a few shingles in each, tell long sets apart before
    their shingles are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    _, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.r_[0, np.cumsum(sizes)]
    points = np.stack([group_counts(sets[i]) for i in order]).astype(np.int32)
    tree, root = CountTree(points, sizes), np.arange(len(sets))
    groups = max(GROUPS, 1 << int(np.log2(sizes.mean() / 2 + 1)))
    fine = np.stack([group_counts(sets[i], groups) for i in order]).astype(np.float32)
    ones = np.ones(groups, np.float32)
    mark = np.zeros(tokens.max(initial=0) + 1, bool)
    for i in range(len(sets)):
        others = np.flatnonzero(root != root[i])
        if len(others) * FANOUT < len(sets):
            near = others[tree.may_match(0, others, points[i], sizes[i])]
        else:
            near = tree.search(points[i], sizes[i])
            near = near[root[near] != root[i]]
        near = near[near > i]
        near = near[(100 + LIKE) * (np.minimum(fine[near], fine[i]) @ ones) >= LIKE * (sizes[near] + sizes[i])]
        if not len(near):
            continue
        own = tokens[ends[i]:ends[i + 1]]
        mark[own] = True
        while len(near):
            part, near = near[:FANOUT * 2], near[FANOUT * 2:]
            at = np.r_[0, np.cumsum(sizes[part])[:-1]]
            both = np.add.reduceat(mark[np.concatenate([tokens[ends[j]:ends[j + 1]] for j in part])].astype(np.int64), at)
            for j in part[100 * both >= LIKE * (sizes[part] + sizes[i] - both)]:
                if root[j] != root[i]:
                    yield int(order[i]), int(order[j])
                    root[root == root[j]] = root[i]
            near = near[root[near] != root[i]]
        mark[own] = False


def search_groups(words: int):
    """Search each group of texts for links between their sets of shingles; rows come sorted by group."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for group in runs(batches, ["_group"]):
            ids = group["_id"].to_pylist()
            pairs = [(ids[a], ids[b]) for a, b in linked(list(shingler.stream(group["_text"])))] if len(ids) > 1 else []
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pairs)], ["a", "b"])

    return searched


def in_groups(members: DataFrame) -> DataFrame:
    """Give each member of a cluster (``_id``, ``_cluster``, ``_size``) the groups in which it meets all that may be alike.

    A cluster of up to ``GROUP_WEIGHT`` is one group.  A larger one is divided
    by set size, as sets that are alike differ by a fifth at most, and then by
    a hash; every two parts of the same or neighbouring sizes make a group.
    """
    weight = F.col("_size") + TEXT_WEIGHT
    total = members.groupBy("_cluster").agg(F.sum(weight).alias("total"))
    large = checkpoint(total.filter(F.col("total") > GROUP_WEIGHT).select("_cluster", F.lit(True).alias("_large")))
    classed = checkpoint(join_spread(members, large, ["_cluster"], "_id").withColumn(
        "_class", F.when(F.col("_large"), F.floor(F.log(F.col("_size")) / F.log(F.lit(100 / LIKE)) + 1e-9)).otherwise(0).cast("int")))
    parts = (classed.groupBy("_cluster", "_class").agg(F.ceil(2 * F.sum(weight) / GROUP_WEIGHT).cast("int").alias("n"))
             .groupBy("_cluster").agg(F.map_from_entries(F.collect_list(F.struct("_class", F.when(F.col("n") > 2, F.col("n")).otherwise(1))))
                                      .alias("_parts")))
    placed = join_spread(classed, parts, ["_cluster"], "_id", "inner")

    def count(step: int):
        return F.coalesce(F.try_element_at("_parts", F.col("_class") + step), F.lit(0))

    def meets(step: int, own_first: bool):
        def name(q):
            own, other = F.struct(F.col("_class").alias("c"), F.col("_part").alias("p")), F.struct(
                (F.col("_class") + step).alias("c"), q.cast("int").alias("p"))
            pair = F.array(own, other) if own_first else F.array(other, own)
            return F.to_json(F.sort_array(pair))
        return F.when(count(step) > 0, F.transform(F.sequence(F.lit(0), count(step) - 1), name)).otherwise(F.array().cast("array<string>"))

    return (placed.withColumn("_part", F.pmod(F.xxhash64("_id"), count(0)).cast("int"))
            .select("_id", "_cluster", F.explode(F.concat(meets(0, True), meets(1, True), meets(-1, False))).alias("_pair"))
            .select("_id", F.concat_ws(":", "_cluster", "_pair").alias("_group")).distinct())


def distinct_sets(sets: DataFrame) -> DataFrame:
    """One row for each different set: ``copies`` and what its smallest ``_id`` has besides ``_key``."""
    own = [c for c in sets.columns if c not in ("_id", "_key")]
    return checkpoint(sets.filter("_key is not null and _id is not null").groupBy("_key")
                      .agg(F.min(F.struct("_id", *own)).alias("first"), F.count(F.lit(1)).alias("copies"))
                      .select("_key", "copies", "first.*"))


def link_sets(texts: DataFrame, sets: DataFrame, classes: DataFrame, close: DataFrame, words: int) -> DataFrame:
    """Verify which of the ``close`` sets are alike; return ``_id``, ``n_shingles`` and ``component_id`` for all ``sets``.

    ``texts`` has ``_id`` and ``_text``, ``classes`` comes from
    :func:`distinct_sets`, and ``close`` has pairs that connect all sets which
    may be alike.  Only texts of such sets are read again.
    """
    clusters = connected_components(close)
    members = checkpoint(clusters.select(F.col("node").alias("_id"), F.col("component").alias("_cluster"))
                         .join(classes.select("_id", F.col("n_shingles").alias("_size")).hint("merge"), "_id"))
    links = checkpoint(texts.join(in_groups(members), "_id").select("_group", "_id", "_text")
                       .repartition("_group").sortWithinPartitions("_group").mapInArrow(search_groups(words), "a long, b long"))
    joined = connected_components(links)
    named = (classes.join(joined.hint("merge"), F.col("_id") == F.col("node"), "left").filter("copies > 1 or node is not null")
             .select("_key", F.coalesce("component", "_id").alias("component_id")))
    return (join_spread(sets.select("_id", "n_shingles", "_key"), checkpoint(named), ["_key"], "_id")
            .select("_id", "n_shingles", F.when(F.col("_id").isNotNull(), F.coalesce("component_id", "_id")).alias("component_id")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link texts whose sets of five-word shingles are alike; return ``id_col``, ``n_shingles``, ``component_id``.

    Words are what ASCII white space separates, with A to Z in lower case.
    Two texts link when their sets have at least 80 % of their union in
    common, exactly; ``component_id`` is the smallest id that links reach.

    Texts with equal sets count once.  Sets that share a rare shingle
    (:func:`rare_shingles`) meet in its bucket, where an R-tree over their
    counts (:class:`CountTree`) finds those that may be alike; only their
    texts are read again and verified.

    Null and empty texts have no shingles and link with nothing, not even each
    other.  A null id is never a ``component_id`` of another row and keeps a
    null one.  Rows that repeat an id are one document with all their links.
    Extra columns are ignored.  An empty table gives an empty result.
    """
    sets = checkpoint(rare_shingles(docs, id_col, text_col))
    classes = distinct_sets(sets)
    close = close_pairs(classes.select("_id", "_point", F.col("_rare").alias("_buckets")), CountPoints)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return link_sets(texts, sets, classes, close, WORDS).withColumnRenamed("_id", id_col)
