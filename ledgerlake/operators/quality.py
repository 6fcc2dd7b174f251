"""Feed validation, de-duplication and per-file checks.

A staged feed row must pass the warehouse constraints before it is loaded:
required columns, column widths, the two enumerations, a positive amount, a
``+7`` phone prefix, a transaction date inside the warehouse period, and no
second, different row with the same id in the same file.  A null value passes
every rule except ``not_null``.

Rules on several rows are checked where the feed has been shuffled by
``trans_id``.  That one hash partitioning serves both the per-(file, id) window
of the conflict check and the per-id window that keeps the first file of every
id.  A load (:func:`checked_feed`) moves only the rows whose id may come again;
all others are checked where they are read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ledgerlake.functions.columns import file_day
from ledgerlake.schemas import (
    FACT_COLUMNS, FEED_COLUMNS, MAX_LENGTHS, NOT_NULL_COLUMNS, OPER_RESULTS, OPER_TYPES, STAGED_COLUMNS, SUM_TYPE,
)

RULES_COL = "_rules"
FIRST_COL = "_first"
CONFLICT_RULE = "conflicting_id"

# Bits that mark repeated ids, at most 16 MB.  With more repeats than fit, more rows are shuffled, but none is missed.
_MARKS = 1 << 27


def feed_period(feed: DataFrame) -> tuple[dt.date, dt.date]:
    """The warehouse period: the calendar month of the earliest feed file's date.

    Only the smallest file name is brought to the driver.
    """
    first = feed.agg(F.min("source_file").alias("f")).first()["f"]
    day = dt.datetime.strptime(_digits(first), "%Y%m%d").date()
    start = day.replace(day=1)
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return start, end


def _digits(name: str) -> str:
    import re

    m = re.search(r"(\d{8})", name or "")
    if not m:
        raise ValueError(f"feed file name without a YYYYMMDD date: {name!r}")
    return m.group(1)


def row_rule_checks(period_start: dt.date | None, period_end: dt.date | None) -> list[tuple[str, Column]]:
    """(rule name, violated) pairs evaluated on one row; a null condition means 'passes'.

    Without a period any transaction date will do.
    """
    checks: list[tuple[str, Column]] = []
    for c in NOT_NULL_COLUMNS:
        checks.append((f"not_null_{c}", F.col(c).isNull()))
    for c, width in MAX_LENGTHS.items():
        checks.append((f"length_{c}", F.length(F.col(c)) > width))
    checks.append(("oper_type_enum", ~F.col("oper_type").isin(OPER_TYPES)))
    checks.append(("oper_result_enum", ~F.col("oper_result").isin(OPER_RESULTS)))
    checks.append(("amt_positive", ~(F.col("amt") > 0)))
    checks.append(("phone_prefix", ~F.col("phone").startswith("+7")))
    if period_start is None or period_end is None:
        return checks
    start = F.lit(dt.datetime.combine(period_start, dt.time())).cast("timestamp_ntz")
    end = F.lit(dt.datetime.combine(period_end, dt.time())).cast("timestamp_ntz")
    checks.append(("date_in_period", ~((F.col("trans_date") >= start) & (F.col("trans_date") < end))))
    return checks


def _broken_row_rules(period_start: dt.date | None, period_end: dt.date | None) -> Column:
    """Names of the rules that a row breaks; they are gathered only for rows that break one, which few do."""
    checks = row_rule_checks(period_start, period_end)
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return F.when(reduce(or_, [cond for _, cond in checks]), names).otherwise(F.array().cast("array<string>"))


def flag_violations(feed: DataFrame, period_start: dt.date | None, period_end: dt.date | None,
                    prepartitioned: bool = False) -> DataFrame:
    """Add ``_rules``: every rule the row breaks, the conflict rule included.

    The input is hash-partitioned by ``trans_id`` (unless it already is), so
    the window over (trans_id, source_file) needs no further shuffle.  Rows are
    sorted once, before their contents are copied for the comparison; the
    order also serves the steps that follow.
    """
    src = (feed if prepartitioned else feed.repartition("trans_id")).sortWithinPartitions("trans_id", "source_file")
    row_rules = _broken_row_rules(period_start, period_end)
    content = F.struct(*[F.col(c) for c in FEED_COLUMNS if c != "trans_id"])
    w = Window.partitionBy("trans_id", "source_file")
    conflict = ~F.min(content).over(w).eqNullSafe(F.max(content).over(w))
    return src.withColumn(
        RULES_COL,
        F.when(conflict, F.array_append(row_rules, F.lit(CONFLICT_RULE))).otherwise(row_rules),
    )


def validate_feed(feed: DataFrame, period_start: dt.date, period_end: dt.date) -> DataFrame:
    """One row per (file, id, broken rule) with the number of the file's rows concerned."""
    flagged = flag_violations(feed, period_start, period_end)
    return (flagged
            .where(F.size(RULES_COL) > 0)
            .select("source_file", "trans_id", F.explode(RULES_COL).alias("rule"))
            .groupBy("source_file", "trans_id", "rule")
            .agg(F.count(F.lit(1)).alias("rows")))


def split_valid(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with their rule names) of a flagged feed."""
    ok = flagged.where(F.size(RULES_COL) == 0).select(*STAGED_COLUMNS)
    bad = flagged.where(F.size(RULES_COL) > 0).select(*STAGED_COLUMNS, F.col(RULES_COL).alias("rules"))
    return ok, bad


def accepted_rows(flagged: DataFrame) -> DataFrame:
    """Rows that break no rule, exact repeats kept once.

    Conflicting ids are rejected, so the accepted rows of one (file, id) are
    identical and one aggregate on that pair collapses them.  The hash
    partitioning by ``trans_id`` already clusters the pair: no extra shuffle.
    """
    ok, _ = split_valid(flagged)
    return ok.dropDuplicates(["trans_id", "source_file"])


def accepted_feed_rows(feed: DataFrame, period_start: dt.date, period_end: dt.date) -> DataFrame:
    return accepted_rows(flag_violations(feed, period_start, period_end))


def mark_first(flagged: DataFrame) -> DataFrame:
    """Add ``_first``: whether a row is the first of its id that breaks no rule (files in ascending name order).

    Replayed, resent or corrected files therefore add nothing twice, and a
    later correction of a loaded id is skipped rather than applied.  Rows are
    only counted, in the order that the flagged feed already has.
    """
    valid = F.size(RULES_COL) == 0
    so_far = Window.partitionBy("trans_id").orderBy("source_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn(FIRST_COL, valid & (F.count_if(valid).over(so_far) == 1))


def first_rows(flagged: DataFrame) -> DataFrame:
    """Each id's first row that breaks no rule: the transactions that a load of all files adds."""
    return mark_first(flagged).where(FIRST_COL).select(*STAGED_COLUMNS)


def new_transactions(feed: DataFrame, period_start: dt.date, period_end: dt.date) -> DataFrame:
    """Transactions loaded by the file-by-file load: accepted, first file of each id."""
    return first_rows(flag_violations(feed, period_start, period_end))


def repeat_marks(feed: DataFrame) -> DataFrame:
    """The bits that :func:`mark_repeated` looks up: one is set for each ``trans_id`` that several rows have.

    Ids are counted by hash.
    """
    return (feed.groupBy(F.xxhash64("trans_id").alias("_code")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .select((F.pmod("_code", F.lit(_MARKS)) + 1).alias("_place"))
            .groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))


def mark_repeated(feed: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Add ``_repeated``: false only for rows whose ``trans_id`` no other row has (or whose bit is not set in ``marks``).

    Every task gets the bitmap; an id that shares its bit with a repeated one is marked too.
    """
    marks = repeat_marks(feed) if marks is None else marks
    place = F.pmod(F.xxhash64("trans_id"), F.lit(_MARKS)) + 1
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (feed.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_bucket", "left")
            .withColumn("_repeated", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))).drop("_bucket", "_bits"))


def checked_parts(feed: DataFrame, period_start: dt.date, period_end: dt.date,
                  marks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The feed with ``_rules`` and ``_first``, as :func:`flag_violations` and :func:`mark_first` add them,
    in two parts: rows whose id comes once, and those whose id may come again.

    A row whose id comes once can break only rules on one row, so it stays where it is.
    """
    marked = mark_repeated(feed, marks)
    alone = marked.where(~F.col("_repeated")).drop("_repeated").withColumn(RULES_COL, _broken_row_rules(period_start, period_end))
    repeated = mark_first(flag_violations(marked.where("_repeated").drop("_repeated"), period_start, period_end))
    return alone.withColumn(FIRST_COL, F.size(RULES_COL) == 0), repeated


def checked_feed(feed: DataFrame, period_start: dt.date, period_end: dt.date) -> DataFrame:
    """Both parts of :func:`checked_parts`."""
    alone, repeated = checked_parts(feed, period_start, period_end)
    return alone.unionByName(repeated)


def loaded_rows(feed: DataFrame, period_start: dt.date, period_end: dt.date) -> DataFrame:
    """What :func:`new_transactions` returns, from two passes over the feed that move few of its rows.

    This suits a result that is stored and used again.
    """
    return checked_feed(feed, period_start, period_end).where(FIRST_COL).select(*STAGED_COLUMNS)


def repair_wording(feed: DataFrame) -> DataFrame:
    """Correct what is only spelled or formatted wrongly: case and outer white space of operation
    types and results, and phones that begin with 8 in place of +7.  All else stays as it is."""
    def spelled(column: str, allowed: list[str]) -> Column:
        tidy = F.lower(F.regexp_replace(column, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
        return F.coalesce(*[F.when(tidy == value.lower(), F.lit(value)) for value in allowed], F.col(column))

    return feed.withColumns({
        "oper_type": spelled("oper_type", OPER_TYPES), "oper_result": spelled("oper_result", OPER_RESULTS),
        "phone": F.when(F.col("phone").rlike(r"^8[0-9]{10}\z"), F.concat(F.lit("+7"), F.substring("phone", 2, 10))).otherwise(F.col("phone"))})


def flag_repaired(feed: DataFrame, period_start: dt.date, period_end: dt.date) -> DataFrame:
    """The feed with its wording repaired and the rules it still breaks; ``_first`` marks the rows that load only now.

    Rows are checked before and after the repair where one shuffle has put
    them, so an id that loads without it is known in the same place.
    """
    before = flag_violations(feed, period_start, period_end)
    loads = F.max(F.size(RULES_COL) == 0).over(Window.partitionBy("trans_id"))
    repaired = repair_wording(before.withColumn("_loads", loads))
    after = mark_first(flag_violations(repaired, period_start, period_end, prepartitioned=True))
    return after.withColumn(FIRST_COL, F.col(FIRST_COL) & ~F.col("_loads")).drop("_loads")


def corrected_transactions(accepted: DataFrame) -> DataFrame:
    """Each accepted id with its latest fact values, and what later files corrected.

    A row of a later file replaces the values when any of them differs, so
    the values in force are always those of the id's previous file.
    """
    values = F.struct(*FACT_COLUMNS)
    earlier = F.lag(values).over(Window.partitionBy("trans_id").orderBy("source_file"))
    corrects = F.col("_earlier").isNotNull() & ~values.eqNullSafe(F.col("_earlier"))
    return (accepted.select("trans_id", "source_file", *FACT_COLUMNS).withColumn("_earlier", earlier)
            .groupBy("trans_id")
            .agg(F.max(F.struct("source_file", *FACT_COLUMNS)).alias("_now"), F.min(F.struct("source_file", "amt")).alias("_first"),
                 F.count_if(corrects).alias("corrections"), F.max(F.when(corrects, F.col("source_file"))).alias("corrected_by"))
            .select("trans_id", *[f"_now.{c}" for c in FACT_COLUMNS], F.col("_first.amt").alias("first_amt"),
                    "corrections", "corrected_by"))


def period_summary(facts: DataFrame) -> DataFrame:
    """Per period: the file that opened it, its transactions and their amount, and how many keys it has seen."""
    return (facts.groupBy("period_start")
            .agg(F.min("source_file").alias("opened_by"), F.count(F.lit(1)).alias("transactions"),
                 F.sum("amt").cast(SUM_TYPE).alias("amount"),
                 *[F.count_distinct(c).alias(name) for c, name in
                   (("card_num", "cards"), ("account_num", "accounts"), ("client", "clients"), ("terminal", "terminals"))]))


def conflicting_duplicate_ids(feed: DataFrame) -> DataFrame:
    """Ids that arrive with two or more different contents, within a file or across files."""
    content = F.struct(*[F.col(c) for c in FEED_COLUMNS if c != "trans_id"])
    per_content = (feed.groupBy("trans_id", content.alias("content"))
                   .agg(F.collect_set("source_file").alias("files_of_content")))
    per_file = (feed.groupBy("trans_id", "source_file")
                .agg(F.min(content).alias("mn"), F.max(content).alias("mx"))
                .groupBy("trans_id")
                .agg(F.count(F.lit(1)).alias("files"),
                     F.max((~F.col("mn").eqNullSafe(F.col("mx"))).cast("int")).alias("same_file_i")))
    contents = per_content.groupBy("trans_id").agg(F.count(F.lit(1)).alias("contents"))
    return (contents.where(F.col("contents") >= 2)
            .join(per_file, "trans_id")
            .select("trans_id", "contents", "files", (F.col("same_file_i") == 1).alias("same_file")))


def repair_day_month(df: DataFrame, col: str = "trans_date", out: str = "repaired") -> DataFrame:
    """Swap day and month of a misread timestamp and drop fractions of a second.

    The swap is unconditional; the result is null when the day was above 12 or
    the swapped date does not exist.
    """
    c = F.col(col)
    repaired = F.try_make_timestamp_ntz(
        F.year(c), F.dayofmonth(c), F.month(c), F.hour(c), F.minute(c), F.second(c).cast("int"))
    return df.withColumn(out, repaired)


def batch_bounds(feed: DataFrame) -> DataFrame:
    """Per file: the period it opens and the ranges of its expiry dates."""
    return (feed.groupBy("source_file")
            .agg(F.min("trans_date").alias("first_trans"),
                 F.min("valid_to").alias("min_valid_to"),
                 F.max("valid_to").alias("max_valid_to"),
                 F.min("passport_valid_to").alias("min_passport_valid_to"),
                 F.max("passport_valid_to").alias("max_passport_valid_to"))
            .withColumn("period_start", F.to_date("first_trans"))
            .withColumn("period_end", F.add_months("period_start", 1))
            .select("source_file", "first_trans", "period_start", "period_end",
                    "min_valid_to", "max_valid_to", "min_passport_valid_to", "max_passport_valid_to"))


def month_rollover_check(feed: DataFrame) -> DataFrame:
    """Per file: whether its latest transaction falls on day 1, which starts a new period."""
    return (feed.groupBy("source_file").agg(F.max("trans_date").alias("latest_trans"))
            .withColumn("rollover", F.dayofmonth("latest_trans") == 1))


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """Reconcile each file: counts, repeats, time range and rows dated off the file's day.

    Exact repeats are counted by first grouping on the whole row (with
    map-side partial aggregation), so the per-file pass works on distinct rows.
    """
    distinct_rows = feed.groupBy(*STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    fday = file_day("source_file")
    d = F.to_date("trans_date")
    return (distinct_rows
            .groupBy("source_file")
            .agg(F.sum("n").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("trans_id").alias("distinct_ids"),
                 F.min("trans_date").alias("first_trans"),
                 F.max("trans_date").alias("last_trans"),
                 F.sum(F.when(d < fday, F.col("n")).otherwise(0)).alias("late_rows"),
                 F.sum(F.when(d > fday, F.col("n")).otherwise(0)).alias("early_rows"))
            .select("source_file", fday.alias("file_day"), F.col("rows").cast("long"),
                    "distinct_ids", (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
                    "first_trans", "last_trans",
                    F.col("late_rows").cast("long"), F.col("early_rows").cast("long")))


def late_arriving_rows(feed: DataFrame) -> DataFrame:
    """Rows that came in a file of a later day than the transaction itself."""
    fday = file_day("source_file")
    return (feed.select("trans_id", "source_file", "trans_date")
            .where(F.to_date("trans_date") < fday)
            .dropDuplicates()
            .withColumn("days_late", F.datediff(file_day("source_file"), F.to_date("trans_date")).cast("int")))


def column_statistics(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values, minimum and maximum as text.

    Minimum and maximum come from one typed aggregate pass (type order, text
    by code point).  Distinct counts unpivot the columns to text and group on
    (column, value) with map-side partial aggregation, which avoids one
    distinct-aggregate expansion per column.
    """
    cols = columns or list(df.columns)
    typed = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)],
        *[F.min(F.col(c)).cast("string").alias(f"mn_{i}") for i, c in enumerate(cols)],
        *[F.max(F.col(c)).cast("string").alias(f"mx_{i}") for i, c in enumerate(cols)],
    )
    per_col = typed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows"),
                 (F.col("rows") - F.col(f"nn_{i}")).alias("nulls"),
                 F.col(f"mn_{i}").alias("min_value"), F.col(f"mx_{i}").alias("max_value"))
        for i, c in enumerate(cols)])).alias("s")).select("s.*")
    unpivoted = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("s")).select("s.*").where(F.col("value").isNotNull())
    distincts = (unpivoted.groupBy("column_name", "value").agg(F.lit(1).alias("one"))
                 .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (per_col.join(F.broadcast(distincts), "column_name", "left")
            .select("column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"),
                    F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
                    "min_value", "max_value"))


def partial_statistics(df: DataFrame, columns: list[str]) -> DataFrame:
    """Statistics of some rows, one line per column, that :func:`merged_statistics` adds to those of others.

    Distinct values are kept as a sketch of a few kilobytes, so one pass over
    the rows does, and later rows never need the earlier ones.
    """
    def of(column: str) -> Column:
        value = F.col(column)
        return F.struct(F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls"),
                        F.hll_sketch_agg(value.cast("string")).alias("distinct_sketch"),
                        F.min(value).cast("string").alias("min_value"), F.max(value).cast("string").alias("max_value"),
                        F.lit(isinstance(df.schema[column].dataType, T.NumericType)).alias("is_number"))

    return df.agg(F.array(*map(of, columns)).alias("_columns")).select(F.inline("_columns"))


def merged_statistics(parts: DataFrame) -> DataFrame:
    """What :func:`column_statistics` says of all rows, from the statistics of parts; distinct values are estimated."""
    def ordered(value: str) -> Column:
        return F.when(F.col(value).isNotNull(), F.struct(F.when(F.col("is_number"), F.col(value).cast(SUM_TYPE)), value))

    return (parts.groupBy("column_name")
            .agg(F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
                 F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_values"),
                 F.min(ordered("min_value"))["min_value"].alias("min_value"), F.max(ordered("max_value"))["max_value"].alias("max_value")))


def distribution_skew(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per key column: rows, distinct values, the most frequent value and its share.

    Counts per (column, value) are pre-aggregated map-side, so a hot key that
    holds a third of all rows costs one partial count per task.  Ties for the
    top value go to the smallest value.
    """
    unpivoted = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("s")).select("s.*")
    counts = unpivoted.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("top_rows"))
    top = (counts.where(F.col("value").isNotNull())
           .join(F.broadcast(totals.select("column_name", "top_rows")), "column_name")
           .where(F.col("n") == F.col("top_rows"))
           .groupBy("column_name").agg(F.min("value").alias("top_value")))
    return (totals.join(top, "column_name", "left")
            .select("column_name", F.col("rows").cast("long"), F.col("distinct_values").cast("long"),
                    "top_value", F.col("top_rows").cast("long"),
                    (F.col("top_rows") / F.col("rows")).cast("double").alias("top_share")))
