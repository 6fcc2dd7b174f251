"""Texts that may be alike, found where they meet: each text names buckets and is described by a short point."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.spread import whole_groups
from ledgerlake.session import checkpoint

FEW = 16
MANY = 4096
ROWS_AT_ONCE = 50_000
ORDER = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


class Points(Protocol):
    """Points of a fixed number of bytes, one row each, that tell which texts may be alike."""

    def __init__(self, rows: np.ndarray) -> None: ...

    def alike(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the rows ``a`` and ``b`` may be alike, pair by pair."""

    def near(self, row: int) -> np.ndarray:
        """All rows that may be like this one."""


def joining(points: Points, count: int) -> Iterator[tuple[int, int]]:
    """Pairs of rows that may be alike and join all rows connected by such pairs, one pair for each join."""
    root = np.arange(count)
    for row in range(count):
        if (root == root[row]).all():
            return
        found = points.near(row)
        others, first = np.unique(root[found], return_index=True)
        fresh = others != root[row]
        for at in found[first[fresh]].tolist():
            yield row, at
        if fresh.any():
            root[np.isin(root, others[fresh])] = root[row]


def forest(pairs: np.ndarray) -> np.ndarray:
    """As few of the pairs as still connect all ids in them.

    Pairs are taken in an order that depends on their ids alone, so searches
    of other buckets choose mostly the same ones.
    """
    pairs = np.unique(np.sort(pairs, axis=1), axis=0)
    pairs = pairs[np.argsort((pairs.astype(np.uint64) * ORDER).sum(axis=1), kind="stable")]
    nodes, ends = np.unique(pairs, return_inverse=True)
    ends, root, count = ends.reshape(-1, 2), np.arange(len(nodes)), len(pairs)
    kept, left = np.zeros(count, bool), np.arange(count)
    while len(left):
        first = np.full(len(nodes), count)
        for side in root[ends[left]].T:
            np.minimum.at(first, side, left)
        trees = np.flatnonzero(first < count)
        kept[first[trees]] = True
        up = np.arange(len(nodes))
        up[trees] = root[ends[first[trees]]].sum(axis=1) - trees
        mutual = trees[(up[up[trees]] == trees) & (trees < up[trees])]
        up[mutual] = mutual
        while (up != up[up]).any():
            up = up[up]
        root = up[root]
        left = left[root[ends[left, 0]] != root[ends[left, 1]]]
    return pairs[kept]


def search_buckets(kind: type[Points]):
    """Search each bucket for pairs that may be alike; rows come sorted by bucket."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        close = np.zeros((0, 2), np.int64)
        for table in whole_groups(batches, "_bucket", ROWS_AT_ONCE):
            ids, buckets = table["_id"].to_numpy(), table["_bucket"].to_numpy()
            rows = np.frombuffer(b"".join(table["_point"].to_pylist()), np.uint8).reshape(len(ids), -1)
            edges = np.r_[0, np.flatnonzero(np.diff(buckets)) + 1, len(ids)]
            sizes = np.diff(edges)
            points, pairs = kind(rows), [close]
            few = np.repeat(sizes <= FEW, sizes)
            for step in range(1, min(FEW, sizes.max())):
                at = np.flatnonzero((buckets[step:] == buckets[:-step]) & few[step:])
                at = at[points.alike(at, at + step)]
                pairs.append(ids[np.c_[at, at + step]])
            for first, size in zip(edges[:-1][sizes > FEW].tolist(), sizes[sizes > FEW].tolist(), strict=True):
                found = list(joining(kind(rows[first:first + size]), size))
                pairs.append(ids[np.array(found, np.int64).reshape(-1, 2) + first])
            close = forest(np.concatenate(pairs))
        yield pa.RecordBatch.from_arrays([pa.array(close[:, 0]), pa.array(close[:, 1])], ["a", "b"])

    return searched


def close_pairs(texts: DataFrame, kind: type[Points]) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all texts whose points may be alike and that meet in a bucket.

    ``texts`` has ``_id``, ``_point`` and ``_buckets``.  Points only go to
    buckets that two texts name.  In one with more than ``MANY`` texts all
    count as alike, which loses no pair and takes no task beyond its share.
    """
    named = texts.select("_id", F.explode("_buckets").alias("_bucket"))
    shared = checkpoint(named.groupBy("_bucket").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_texts")).filter("_texts > 1"))
    meeting = checkpoint(named.join(shared.hint("merge"), "_bucket"))
    searched = (meeting.filter(F.col("_texts") <= MANY).select("_bucket", "_id").join(texts.select("_id", "_point").hint("merge"), "_id")
                .repartition("_bucket").sortWithinPartitions("_bucket").mapInArrow(search_buckets(kind), "a long, b long"))
    return searched.unionByName(meeting.filter(F.col("_texts") > MANY).select(F.col("_first").alias("a"), F.col("_id").alias("b"))).distinct()
