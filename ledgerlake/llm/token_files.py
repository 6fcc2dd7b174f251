"""Token ids in ORC files: run-length encoded integers, row indexes and Bloom filters on document ids."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.word_cache import tokenizer_cache
from ledgerlake.session import scratch_dir

STRIPE_BYTES = 16 << 20
INDEX_ROWS = 1000
CACHES: dict[str, object] = {}


def worker_cache(path: str):
    """The word cache of this worker process, kept from task to task."""
    if path not in CACHES:
        CACHES[path] = tokenizer_cache(path, spaced=False)
    return CACHES[path]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text and write ``id_col``, ``file_start`` and ``ids`` to ORC files in ascending id order.

    Files hold ranges of ids and are sorted within, so a reader of some ids
    skips files, stripes and row groups by their statistics and by the Bloom
    filter on the id, and stripes are read in parallel.  ``file_start``
    counts the ids before a text in its file.  ``tokenizer`` is a byte-level
    BPE file of the tokenizers library; ``end_id`` follows each text.  Null
    and empty texts have the end id alone; null document ids come first.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, start = worker_cache(tokenizer), end_id.to_bytes(4, "little"), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [words.encode(text.as_py()) + end for text in part.column(1)]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ends[:-1] + start, pa.int64()), lists],
                                                 ["_id", "file_start", "ids"])
                start += int(ends[-1])

    (docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, F.xxhash64(text_col))
     .mapInArrow(encoded, "_id long, file_start long, ids array<int>").withColumnRenamed("_id", id_col)
     .write.option("orc.bloom.filter.columns", id_col).option("orc.create.index", "true")
     .option("orc.row.index.stride", INDEX_ROWS).option("orc.stripe.size", STRIPE_BYTES)
     .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back, with ``start``: how many ids all texts before this one have.

    Only the files' totals, one row per file, are broadcast.
    """
    rows = spark.read.orc(path).withColumn("_file", F.input_file_name())
    id_col = rows.columns[0]
    files = sorted(rows.groupBy("_file").agg(F.min(id_col).alias("first"), F.max(F.struct(
        "file_start", F.size("ids").alias("n"))).alias("last")).collect(),
        key=lambda r: (r["first"] is not None, r["first"]))
    starts, total = [], 0
    for r in files:
        starts.append((r["_file"], total))
        total += r["last"]["file_start"] + r["last"]["n"]
    before = spark.createDataFrame(starts, "_file string, _before long")
    return rows.join(F.broadcast(before), "_file").select(
        id_col, (F.col("_before") + F.col("file_start")).alias("start"), "ids")


def ids_digest(tokens: DataFrame) -> DataFrame:
    """The number of ids and their CRC-32 as little-endian integers, in place of ``ids``."""
    id_col = tokens.columns[0]

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), lists.offsets.to_numpy()
            crcs = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()), pa.array(crcs, pa.int64())],
                ["_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digested, "_id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("_id", id_col)


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all texts' ids to new token files in the shared scratch folder and return their digests as read back.

    Each repeated row is written by itself.  Extra columns are ignored.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, f"token-files-{uuid.uuid4().hex}")
    write_token_files(docs, tokenizer, path, id_col=id_col, text_col=text_col)
    return ids_digest(read_token_files(spark, path))
