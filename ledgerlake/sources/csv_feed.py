"""Reading feed CSV: raw upload lines and CSV files, with a quarantine for bad lines.

A feed file is comma-separated with a header naming the 20 feed columns.
Fields may be wrapped in double quotes, inside which commas are literal and
a doubled quote stands for one quote.  Empty fields are nulls and text is
kept exactly as written.  Parsing is done with built-in expressions (a
quote-aware split, ``try_cast`` behind strict patterns), so it runs in the
JVM and splits with the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.schemas import FEED_COLUMNS, FEED_SCHEMA

# A comma is a separator when an even number of quotes follows it on the line.
_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_AMOUNT = r"^-?\d+(\.\d{1,2})?$"

_TYPES = {f.name: f.dataType.simpleString() for f in FEED_SCHEMA.fields}


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field)), r'"$', "")
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(value == "", F.lit(None)).otherwise(value)


def _typed(name: str, raw: Column) -> tuple[Column, Column]:
    """(typed value, parse failure) of one field; an empty field is null and never fails."""
    kind = _TYPES[name]
    if kind == "timestamp_ntz":
        value = F.when(raw.rlike(_TS), raw.try_cast("timestamp_ntz"))
    elif kind == "date":
        value = F.when(raw.rlike(_DATE), raw.try_cast("date"))
    elif kind.startswith("decimal"):
        value = F.when(raw.rlike(_AMOUNT), raw.try_cast(kind))
    else:
        return raw, F.lit(False)
    return value, raw.isNotNull() & value.isNull()


def _in_time_order(parsed: DataFrame) -> DataFrame:
    """Turn year-day-month times into year-month-day, without fractions, in files written that way.

    A file is taken to be one when more of its times fall on the date in its
    name if they are read so.
    """
    place = FEED_COLUMNS.index("trans_date")

    def turned(time: Column) -> Column:
        return F.when(time.rlike(_TS), F.regexp_replace(time, r"^(\d+)-(\d+)-(\d+) ([\d:]+).*$", "$1-$3-$2 $4")).otherwise(time)

    def on_named_day(time: Column) -> Column:
        return F.count_if(F.replace(F.left(time, F.lit(10)), F.lit("-")) == F.regexp_extract("source_file", r"(\d{8})", 1))

    time = F.get("_f", F.lit(place))
    files = parsed.groupBy("source_file").agg((on_named_day(turned(time)) > on_named_day(time)).alias("_day_first"))
    fields = F.transform("_f", lambda field, i: F.when(i == place, turned(field)).otherwise(field))
    return (parsed.join(files, "source_file", "left")
            .withColumn("_f", F.when(F.col("_day_first"), fields).otherwise(F.col("_f"))).drop("_day_first"))


def parse_feed_lines(lines: DataFrame, either_time_order: bool = False) -> DataFrame:
    """Parse raw lines (source_file, line_no, line) into typed columns plus ``reason``.

    Header lines (line 1) and empty lines are dropped.  ``reason`` is null for
    a good line, ``field_count`` when it does not have exactly 20 fields, or
    ``bad_<column>`` for the first column (in header order) that does not parse.
    With ``either_time_order``, files may write times as year-day-month.
    """
    body = (lines.dropDuplicates(["source_file", "line_no"])
            .where(F.col("line_no") > 1)
            .withColumn("_text", F.regexp_replace(F.col("line"), "\r$", ""))
            .where(F.col("_text") != ""))
    fields = F.transform(F.split(F.col("_text"), _SPLIT, -1), _unquote)
    parsed = body.withColumn("_f", fields).withColumn("_n", F.size("_f"))
    if either_time_order:
        parsed = _in_time_order(parsed)
    typed = [_typed(name, F.get("_f", F.lit(i)))[0].alias(name) for i, name in enumerate(FEED_COLUMNS)]
    staged = parsed.select("source_file", "line_no", "line", "_n", "_f", *typed)
    raws = {name: F.get("_f", F.lit(i)) for i, name in enumerate(FEED_COLUMNS)}
    first_bad = F.coalesce(*[F.when(raws[n].isNotNull() & F.col(n).isNull(), F.lit(f"bad_{n}"))
                             for n in FEED_COLUMNS if _TYPES[n] != "string"])
    reason = F.when(F.col("_n") != len(FEED_COLUMNS), F.lit("field_count")).otherwise(first_bad)
    # As one generated row: a filter on the reason then stays above it, and no line is parsed twice.
    return staged.select(F.inline(F.array(F.struct("source_file", "line_no", "line", *[
        F.when(F.col("_n") == len(FEED_COLUMNS), F.col(n)).alias(n) for n in FEED_COLUMNS], reason.alias("reason")))))


def read_feed_csv(lines: DataFrame) -> DataFrame:
    """Typed feed rows of the lines that parse, with their file and line number."""
    return (parse_feed_lines(lines).where(F.col("reason").isNull())
            .select(*FEED_COLUMNS, "source_file", "line_no"))


def malformed_feed_lines(lines: DataFrame) -> DataFrame:
    """The lines that cannot be parsed, with the reason and the line as stored."""
    return (parse_feed_lines(lines).where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "reason", "line"))


def read_feed_files(spark: SparkSession, path: str, strict: bool = True,
                    timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]") -> DataFrame:
    """Read feed CSV files with the declared 20-column schema (never inferred).

    Strict mode fails on the first malformed line; the check is forced by an
    action that reads every column, since a plain ``count()`` parses nothing.
    Permissive mode keeps the raw text of bad lines in ``_corrupt_record``
    for the caller to quarantine.  Each row carries the name of its file.
    """
    schema = FEED_SCHEMA if strict else StructType([*FEED_SCHEMA.fields, StructField("_corrupt_record", StringType())])
    reader = (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
              .option("timestampNTZFormat", timestamp_format).option("dateFormat", "yyyy-MM-dd")
              .option("mode", "FAILFAST" if strict else "PERMISSIVE"))
    df = reader.csv(path).withColumn("source_file", F.col("_metadata.file_name"))
    if strict:
        df.select(*FEED_COLUMNS).write.format("noop").mode("overwrite").save()
    return df
