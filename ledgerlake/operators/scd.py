"""Slowly changing dimensions: full history (SCD2) and current state (SCD1).

The warehouse loads feed files one at a time, in ascending file-name order,
each at its load time (midnight of the date in the name).  For one natural key
the outcome of that sequence depends only on the key's own sequence of
incoming tuples, so the whole sequence of loads is replayed set-based:

* per (key, file) the incoming tuple is the key's row with the latest
  (trans_date, trans_id) in the file's batch (a partial aggregate);
* the stored open version (latest start_dt) is put in front of the key's
  sequence, and ``lag`` over a window partitioned by the key tells, per file,
  whether the key is new (insert), changed (update) or unchanged;
* every insert or update opens a version at the file's load time; ``lead``
  over the changed rows gives its end, and the stored open versions close at
  the key's first update.

The window is partitioned by the natural key and holds at most one row per
file, so a hot key never concentrates transaction rows in one task.  New
version keys are consecutive integers after the largest stored key, ordered
by (file, natural key): exactly the keys a file-by-file load hands out.

:func:`merge_scd2` is the incremental form used to load one batch into a
stored history; replaying all files and merging them one by one give the same
tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.columns import load_time
from ledgerlake.operators.keys import assign_keys
from ledgerlake.session import checkpoint

FILE = "source_file"


def latest_per_key(batch: DataFrame, key: str, attrs: list[str], by_file: bool = True,
                   key_alias: str | None = None) -> DataFrame:
    """Per key (and file): the attribute values of its row with the latest (trans_date, trans_id)."""
    group = [key, FILE] if by_file else [key]
    latest = F.max(F.struct("trans_date", "trans_id", *attrs)).alias("_latest")
    out = batch.groupBy(*group).agg(latest).select(
        *group, *[F.col(f"_latest.{a}").alias(a) for a in attrs])
    return out.withColumnRenamed(key, key_alias) if key_alias else out


@dataclass
class Replay:
    """Result of replaying all loads of one dimension.

    versions: every version (stored and new) with ``created_file`` (null for stored ones).
    states: per (key, file) of the incoming sequence, the version key open
      after that file's load and the change it made (insert, update or null).
    """

    versions: DataFrame
    states: DataFrame


def replay_scd2(incoming: DataFrame, key: str, attrs: list[str], version_key: str,
                stored: DataFrame | None = None, first_key: int = 1) -> Replay:
    """Replay file-by-file SCD2 loads of ``incoming`` (one row per key and file)."""
    inc = incoming.select(key, FILE, *attrs).withColumn("_pos", F.lit(1)) \
        .withColumn("_init_key", F.lit(None).cast("long"))
    if stored is not None:
        open_latest = (stored.where(F.col("end_dt").isNull())
                       .groupBy(key)
                       .agg(F.max(F.struct("start_dt", version_key, *attrs)).alias("_s")))
        init = open_latest.select(
            key, F.lit(None).cast("string").alias(FILE), *[F.col(f"_s.{a}").alias(a) for a in attrs],
            F.lit(0).alias("_pos"), F.col(f"_s.{version_key}").cast("long").alias("_init_key"))
        seq = init.unionByName(inc)
    else:
        seq = inc

    # Sorted before the windows copy each tuple, so that it is moved only once.
    seq = seq.repartition(key).sortWithinPartitions(key, "_pos", FILE)
    w = Window.partitionBy(key).orderBy("_pos", FILE)
    tup = F.struct(*[F.col(a) for a in attrs])
    seq = seq.withColumn(
        "_change",
        F.when(F.col("_pos") == 0, F.lit(None))
        .when(F.lag("_pos").over(w).isNull(), F.lit("insert"))
        .when(~tup.eqNullSafe(F.lag(tup).over(w)), F.lit("update")))
    # The stored open version stays current until the key's first change.
    seq = seq.withColumn("_init_key", F.max("_init_key").over(Window.partitionBy(key)))
    # The file whose version is open after this row's load.
    seq = seq.withColumn(
        "_cur_file",
        F.last(F.when(F.col("_change").isNotNull(), F.col(FILE)), ignorenulls=True)
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # The sequence feeds the new versions, the closing of stored ones and the
    # per-file states; materialise it once so the windows run once.
    seq = checkpoint(seq)
    changed = seq.where(F.col("_change").isNotNull()).select(key, FILE, *attrs)
    wc = Window.partitionBy(key).orderBy(FILE)
    changed = (changed.withColumn("start_dt", load_time(FILE))
               .withColumn("end_dt", F.lead(load_time(FILE)).over(wc)))
    keyed = assign_keys(changed, [FILE, key], version_key, start=first_key)
    new_versions = keyed.select(
        F.col(version_key), F.col(key), *attrs, "start_dt", "end_dt", F.col(FILE).alias("created_file"))

    if stored is not None:
        first_update = (seq.where(F.col("_change") == "update")
                        .groupBy(key).agg(F.min(FILE).alias("_first_update")))
        closed = (stored.join(first_update, key, "left")
                  .withColumn("end_dt", F.when(F.col("end_dt").isNull() & F.col("_first_update").isNotNull(),
                                               load_time("_first_update")).otherwise(F.col("end_dt")))
                  .select(F.col(version_key).cast("long").alias(version_key), key, *attrs, "start_dt", "end_dt",
                          F.lit(None).cast("string").alias("created_file")))
        versions = closed.unionByName(new_versions)
    else:
        versions = new_versions

    lookup = keyed.select(key, F.col(FILE).alias("_cur_file"), F.col(version_key).alias("_new_key"))
    states = (seq.where(F.col("_pos") == 1)
              .join(lookup, [key, "_cur_file"], "left")
              .select(key, FILE, F.coalesce("_new_key", "_init_key").alias(version_key),
                      F.col("_change").alias("change")))
    return Replay(versions=versions, states=states)


def merge_scd2(history: DataFrame, batch_latest: DataFrame, key: str, attrs: list[str],
               version_key: str, load_ts, first_key: int) -> tuple[DataFrame, DataFrame]:
    """Load one batch into a stored history.

    ``batch_latest`` holds one row per key (its latest tuple in the batch).
    Returns the new history and the per-key changes (key, change) of the batch.
    A key without an open version gets one; a key whose tuple differs from
    its open version with the latest start_dt has all open versions closed at
    ``load_ts`` and a new one opened; nothing is ever deleted.
    """
    ts = F.lit(load_ts).cast("timestamp_ntz")
    open_latest = (history.where(F.col("end_dt").isNull()).groupBy(key)
                   .agg(F.max(F.struct("start_dt", version_key, *attrs)).alias("_s")))
    cur = open_latest.select(key, F.struct(*[F.col(f"_s.{a}").alias(a) for a in attrs]).alias("_cur"))
    b = batch_latest.select(key, *attrs).join(cur, key, "left")
    tup = F.struct(*[F.col(a) for a in attrs])
    b = b.withColumn("change", F.when(F.col("_cur").isNull(), F.lit("insert"))
                     .when(~tup.eqNullSafe(F.col("_cur")), F.lit("update")))
    changes = b.where(F.col("change").isNotNull()).select(key, *attrs, "change")
    new_rows = assign_keys(changes.select(key, *attrs), [key], version_key, start=first_key) \
        .withColumn("start_dt", ts).withColumn("end_dt", F.lit(None).cast("timestamp_ntz"))
    updated = changes.where(F.col("change") == "update").select(key, F.lit(True).alias("_upd"))
    closed = (history.join(updated, key, "left")
              .withColumn("end_dt", F.when(F.col("end_dt").isNull() & F.col("_upd"), ts)
                          .otherwise(F.col("end_dt")))
              .drop("_upd"))
    cols = [version_key, key, *attrs, "start_dt", "end_dt"]
    return closed.select(*cols).unionByName(new_rows.select(*cols)), changes.select(key, "change")


def current_versions(history: DataFrame) -> DataFrame:
    """The open versions (null end_dt); a key with two open versions yields both."""
    return history.where(F.col("end_dt").isNull())


def scd1_from_history(history: DataFrame, key: str, attrs: list[str], version_key: str) -> DataFrame:
    """Current state per key: the open version with the latest start_dt.

    create_dt is the earliest start_dt of the key's versions; update_dt is the
    open version's start_dt when the key has more than one version.
    """
    stats = history.groupBy(key).agg(
        F.min("start_dt").alias("create_dt"),
        F.count(F.lit(1)).alias("_versions"),
        F.max(F.when(F.col("end_dt").isNull(), F.struct("start_dt", version_key, *attrs))).alias("_s"))
    return (stats.where(F.col("_s").isNotNull())
            .select(key, *[F.col(f"_s.{a}").alias(a) for a in attrs], "create_dt",
                    F.when(F.col("_versions") > 1, F.col("_s.start_dt")).alias("update_dt")))


def last_change_time(history: DataFrame, key: str, version_key: str, compare: list[str]) -> DataFrame:
    """Per key: create_dt (first start_dt) and update_dt, the start_dt of the latest
    version whose ``compare`` values differ from the previous version's (null if none)."""
    w = Window.partitionBy(key).orderBy("start_dt", version_key)
    prev = F.lag(F.struct(*[F.col(c) for c in compare])).over(w)
    cur = F.struct(*[F.col(c) for c in compare])
    flagged = history.withColumn("_changed", prev.isNotNull() & ~cur.eqNullSafe(prev))
    return flagged.groupBy(key).agg(
        F.max(F.when(F.col("_changed"), F.col("start_dt"))).alias("update_dt"),
        F.min("start_dt").alias("create_dt"))


def detect_changes(incoming: DataFrame, stored: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct incoming tuples that no stored version (open or closed) has held; nulls compare equal."""
    return incoming.select(*cols).distinct().subtract(stored.select(*cols))


def history_check(history: DataFrame, entity: str, key: str, version_key: str) -> DataFrame:
    """Natural keys whose version history breaks the SCD2 rules.

    Problems: several_open, end_not_after_start, overlap (periods [start, end)
    intersect, a null end meaning no end) and gap (a closed version's end
    differs from the next version's start), versions ordered by (start_dt, key).
    """
    w = Window.partitionBy(key).orderBy("start_dt", version_key)
    nonempty = F.col("end_dt").isNull() | (F.col("end_dt") > F.col("start_dt"))
    no_end = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    run_max_end = F.max(F.when(nonempty, F.coalesce(F.col("end_dt"), no_end))) \
        .over(w.rowsBetween(Window.unboundedPreceding, -1))
    h = (history
         .withColumn("_next_start", F.lead("start_dt").over(w))
         .withColumn("_overlap", nonempty & (F.col("start_dt") < run_max_end))
         .withColumn("_gap", F.col("end_dt").isNotNull() & F.col("_next_start").isNotNull()
                     & (F.col("end_dt") != F.col("_next_start"))))
    per_key = h.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.col("end_dt").isNull().cast("int")).alias("_open"),
        F.max((F.col("end_dt") <= F.col("start_dt")).cast("int")).alias("_bad_end"),
        F.max(F.col("_overlap").cast("int")).alias("_overlap"),
        F.max(F.col("_gap").cast("int")).alias("_gap"))
    problems = F.array_compact(F.array(
        F.when(F.col("_open") > 1, F.lit("several_open")),
        F.when(F.col("_bad_end") == 1, F.lit("end_not_after_start")),
        F.when(F.col("_overlap") == 1, F.lit("overlap")),
        F.when(F.col("_gap") == 1, F.lit("gap"))))
    return (per_key.select(F.lit(entity).alias("entity"), F.col(key).cast("string").alias("natural_id"),
                           F.explode(problems).alias("problem"), F.col("versions").cast("long")))


def as_of(history: DataFrame, key: str, version_key: str, attrs: list[str], at) -> DataFrame:
    """The version of each key valid at ``at``: start_dt <= at < end_dt (null end: no end).

    When several are valid the latest start_dt wins, then the larger version key.
    """
    t = F.lit(at).cast("timestamp_ntz")
    valid = history.where((F.col("start_dt") <= t) & (F.col("end_dt").isNull() | (t < F.col("end_dt"))))
    best = valid.groupBy(key).agg(F.max(F.struct("start_dt", version_key, *attrs)).alias("_s"))
    return best.select(key, F.col(f"_s.{version_key}").alias(version_key),
                       *[F.col(f"_s.{a}").alias(a) for a in attrs], F.col("_s.start_dt").alias("start_dt"))
