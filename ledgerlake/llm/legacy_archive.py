"""Conversion of legacy ARC web archives to WARC."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.spread import join_spread

END = b"\r\n\r\n"
LEAST_REVISIT = 1000
RECORDS_A_FILE = 2000
BYTES_A_BATCH = 8 << 20
ARC_SCHEMA = ("archive string, offset long, url string, ip string, date string, mime string, head string, "
              "payload binary, payload_digest string, payload_bytes long")
WARC_SCHEMA = ("record_id string, record_type string, url string, date string, head string, payload_digest string, "
               "payload_bytes long, refers_to string")
# The field names that an archive's version block may give its header lines, and what they are here.
FIELDS = {"url": "url", "ip-address": "ip", "archive-date": "date", "content-type": "mime", "archive-length": "length"}


def unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Each record of an ARC archive: its offset, its header fields by name, and its block.

    The first record describes the archive: its last line names the fields of
    all header lines, five in version 1 and ten in version 2.  A block has
    the length that its header declares, whatever bytes it holds.
    """
    names = ["url", "ip-address", "archive-date", "content-type", "archive-length"]
    at = 0
    while at < len(content):
        if content[at:at + 1] in (b"\n", b"\r"):  # between records
            at += 1
            continue
        end = content.find(b"\n", at)
        if end < 0:
            raise ValueError(f"the header line at {at} does not end")
        values = content[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        first = values[0].startswith("filedesc:")
        given = names if not first or len(values) != 5 else names[:5]
        if len(values) != len(given) and not first:
            raise ValueError(f"the header line at {at} has {len(values)} fields, not {len(given)}")
        length = int(values[-1])
        block = content[end + 1:end + 1 + length]
        if len(block) < length:
            raise ValueError(f"the record at {at} is cut short")
        if first:
            lines = block.decode("utf-8", "replace").split("\n")
            if len(lines) > 1 and " " in lines[1]:
                names = [name.lower() for name in lines[1].split()]
        yield at, dict(zip(given, values, strict=False)), block
        at = end + 1 + length


def batched(rows: Iterator[tuple], schema: list[str], types: list[pa.DataType], weight: int | None = None) -> Iterator[pa.RecordBatch]:
    """Collect rows into batches that stay small by the bytes in column ``weight``."""
    held: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], schema)

    for row in rows:
        held.append(row)
        size += len(row[weight]) if weight is not None else 200
        if size > BYTES_A_BATCH:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def names_and_types(schema: str) -> tuple[list[str], list[pa.DataType]]:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    pairs = [column.split() for column in schema.split(", ")]
    return [name for name, _ in pairs], [kinds[kind] for _, kind in pairs]


def read_arc(files: DataFrame) -> DataFrame:
    """Read ARC archives, plain or gzipped, from ``path`` and ``content`` as Spark's binary file source gives them.

    One row per record but the archives' own descriptions.  ``head`` is the
    HTTP response's head and ``payload`` what follows it; a record that isn't
    an HTTP response is all payload.  ``payload_digest`` is the SHA-1 in
    hexadecimal.  A null ``content`` has no records; a record shorter than
    declared fails the job.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                for at, fields, block in arc_records(unpacked(content.as_py() or b"")):
                    if fields["url"].startswith("filedesc:"):
                        continue
                    head, payload = b"", block
                    if block.startswith(b"HTTP/"):
                        head, _, payload = block.partition(END)
                    known = {FIELDS[k]: v for k, v in fields.items() if k in FIELDS}
                    yield (path.as_py(), at, known.get("url"), known.get("ip"), known.get("date"), known.get("mime"),
                           head.decode("latin-1"), payload, hashlib.sha1(payload).hexdigest(), len(payload))

    names, types = names_and_types(ARC_SCHEMA)
    return files.select("path", "content").mapInArrow(lambda batches: batched(rows(batches), names, types, 7), ARC_SCHEMA)


def record_id(archive: str, offset: int) -> str:
    """The same identifier whenever a record is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>"


def warc_record(archive, offset, url, ip, date, mime, head, payload, digest, original) -> bytes:
    """One WARC record without its end mark; ``original`` is the archive and offset that a revisit refers to."""
    http = bool(head)
    kind = "revisit" if original else "response" if http else "resource"
    block = head.encode("latin-1") + END if http else b""
    if not original:
        block += payload
    date = (date or "").ljust(14, "0")
    lines = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(archive, offset),
        "WARC-Date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        "WARC-Target-URI": url,
        "WARC-IP-Address": ip,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": record_id(*original) if original else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest" if original else None,
        "Content-Type": "application/http; msgtype=response" if http else mime,
        "Content-Length": str(len(block)),
    }
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode() + b"\r\n" + block


def write_warc(records: DataFrame, path: str, prefer: str) -> None:
    """Write records of :func:`read_arc` as gzipped WARC files of at most ``RECORDS_A_FILE`` records.

    Of records with equal payloads of at least ``LEAST_REVISIT`` bytes, the
    one with the largest ``prefer`` is written whole and the others as
    revisits of it.  Payloads move once, spread evenly however many copies
    one of them has.
    """
    place = F.struct("archive", "offset")
    originals = (records.filter(F.col("payload_bytes") >= LEAST_REVISIT).groupBy("payload_digest")
                 .agg(F.max(F.struct(F.col(prefer), place.alias("place"))).alias("o"), F.count(F.lit(1)).alias("n"))
                 .filter("n > 1").select("payload_digest", F.col("o.place.archive").alias("_archive"), F.col("o.place.offset").alias("_offset")))
    joined = join_spread(records.withColumn("_place", place), originals, ["payload_digest"], "_place")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for *fields, archive, offset in zip(*batch.columns, strict=True):
                fields, original = [f.as_py() for f in fields], (archive.as_py(), offset.as_py())
                yield (warc_record(*fields, None if original[0] is None or original == tuple(fields[:2]) else original),)

    (joined.select("archive", "offset", "url", "ip", "date", "mime", "head", "payload", "payload_digest", "_archive", "_offset")
     .mapInArrow(lambda batches: batched(rows(batches), ["value"], [pa.binary()], 0), "value binary")
     .select(F.col("value").cast("string"))  # the same bytes
     .write.option("lineSep", END.decode()).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_A_FILE).text(path))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's named fields and block."""
    at = 0
    while at < len(content):
        end = content.index(END, at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start = end + len(END)
        stop = start + int(fields["Content-Length"])
        if content[stop:stop + len(END)] != END:
            raise ValueError(f"the record at {at} does not have its declared length")
        yield fields, content[start:stop]
        at = stop + len(END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files back: one row per record, with its payload's digest and size; null sizes for revisits.

    The payload of a whole record is hashed anew and must match its header.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for content in batch.column(0):
                for fields, block in warc_records(unpacked(content.as_py())):
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    head, payload = b"", block
                    if fields["Content-Type"].startswith("application/http"):
                        head, _, payload = block.partition(END)
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
                    yield (fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"), fields["WARC-Date"],
                           head.decode("latin-1"), digest, None if revisit else len(payload), fields.get("WARC-Refers-To"))

    names, types = names_and_types(WARC_SCHEMA)
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(lambda batches: batched(rows(batches), names, types), WARC_SCHEMA))
