"""Warehouse jobs: one function per published table or report, taking (spark, data_dir).

``data_dir`` holds the input tables as Parquet (``card_feed``, ``feed_lines``,
``terminal_versions``, ``client_versions``, ``case_outcomes``).  Every job
reads what it needs from there and returns a lazy DataFrame; nothing is
collected.  Loaded transactions are the feed rows that pass validation and
are new when the files are loaded in ascending name order.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.operators import fraud, quality
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import STAGED_COLUMNS
from ledgerlake.session import configure
from ledgerlake.sources import tables


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return tables.read_card_feed(spark, data_dir)


_BUILT: dict[tuple[int, str], Warehouse] = {}


def _warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse built from ``data_dir``, built once per session and reused by later jobs.

    Its staged feed, version sequences, keys and keyed facts are checkpointed
    as they are first needed, so later reports read materialised tables.
    Call :func:`forget_warehouse` after the input tables change.
    """
    configure(spark)
    key = (id(spark), os.path.abspath(data_dir))
    if key not in _BUILT:
        _BUILT[key] = Warehouse.from_dir(spark, data_dir)
    return _BUILT[key]


def forget_warehouse(spark: SparkSession | None = None, data_dir: str | None = None) -> None:
    """Drop built warehouses (all, or the one of ``data_dir`` in ``spark``) so the next job rebuilds."""
    for key in list(_BUILT):
        if (spark is None or key[0] == id(spark)) and (data_dir is None or key[1] == os.path.abspath(data_dir)):
            del _BUILT[key]


def build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build and materialise every warehouse table of ``data_dir`` now."""
    wh = _warehouse(spark, data_dir)
    for table in (wh.terminal_history, wh.client_history, wh.account_history, wh.card_history,
                  wh.card_directory, wh.fact_keyed):
        table.write.format("noop").mode("overwrite").save()
    return wh


# ---- feed checks ------------------------------------------------------------------
def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    return quality.validate_feed(feed, *quality.feed_period(feed))


def accepted_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    return quality.accepted_feed_rows(feed, *quality.feed_period(feed)).select(*STAGED_COLUMNS)


def new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    return quality.new_transactions(feed, *quality.feed_period(feed)).select(*STAGED_COLUMNS)


def conflicting_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_duplicate_ids(_feed(spark, data_dir))


def batch_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.batch_bounds(_feed(spark, data_dir))


def month_rollover_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.month_rollover_check(_feed(spark, data_dir))


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_file_summary(_feed(spark, data_dir))


def late_arriving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arriving_rows(_feed(spark, data_dir))


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_statistics(_feed(spark, data_dir), STAGED_COLUMNS)


def distribution_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distribution_skew(_feed(spark, data_dir), ["terminal", "card_num", "account_num", "client"])


# ---- dimensions -------------------------------------------------------------------
def terminal_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).terminal_history


def client_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).client_history


def account_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).account_history


def card_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).card_history


def card_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).card_directory.select("card_dir_key", "card_num")


def terminal_current_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).terminal_current()


def client_current_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).client_current()


def account_current_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).account_current()


def card_current_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).card_current()


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).audit()


# ---- facts ------------------------------------------------------------------------
def fact_transactions_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).fact_transactions_keyed()


def fact_transactions_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark, data_dir).fact_transactions_natural()


# ---- fraud report -----------------------------------------------------------------
def _day_and_ts(wh: Warehouse, day: dt.date | None, report_ts: dt.datetime | None):
    d = fraud.resolve_day(wh.loaded, day)
    return d, report_ts or fraud.default_report_ts(d)


def report_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.report_day(_warehouse(spark, data_dir).loaded)


def _rule(rule, spark, data_dir, day=None, report_ts=None) -> DataFrame:
    wh = _warehouse(spark, data_dir)
    d, ts = _day_and_ts(wh, day, report_ts)
    return rule(wh, d, ts).select(*fraud.REPORT_COLUMNS)


def fraud_expired_passport(spark: SparkSession, data_dir: str, day=None, report_ts=None) -> DataFrame:
    return _rule(fraud.expired_passport, spark, data_dir, day, report_ts)


def fraud_expired_contract(spark: SparkSession, data_dir: str, day=None, report_ts=None) -> DataFrame:
    return _rule(fraud.expired_contract, spark, data_dir, day, report_ts)


def fraud_multi_city(spark: SparkSession, data_dir: str, day=None, report_ts=None) -> DataFrame:
    return _rule(fraud.multi_city, spark, data_dir, day, report_ts)


def fraud_amount_probing(spark: SparkSession, data_dir: str, day=None, report_ts=None) -> DataFrame:
    return _rule(fraud.amount_probing, spark, data_dir, day, report_ts)


def fraud_multi_city_literal(spark: SparkSession, data_dir: str, day=None, report_ts=None) -> DataFrame:
    return _rule(fraud.multi_city_literal, spark, data_dir, day, report_ts)


def fraud_amount_probing_literal(spark: SparkSession, data_dir: str, day=None, report_ts=None) -> DataFrame:
    return _rule(fraud.amount_probing_literal, spark, data_dir, day, report_ts)


def fraud_report(spark: SparkSession, data_dir: str, day=None, report_ts=None,
                 report_path: str | None = None) -> DataFrame:
    """The daily report for D; with ``report_path`` it is also stored (day D replaced) and exposed as a view."""
    report = _rule(fraud.fraud_report, spark, data_dir, day, report_ts)
    if report_path is None:
        return report
    from ledgerlake.plans.report import store_report

    return store_report(report, report_path, day=fraud.resolve_day(_warehouse(spark, data_dir).loaded, day))


def close_neighbours(spark: SparkSession, data_dir: str, day=None, gap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    wh = _warehouse(spark, data_dir)
    d = fraud.resolve_day(wh.loaded, day)
    gap_us = int(gap.total_seconds() * 1_000_000)
    return fraud.close_neighbours(wh, d, gap_us).select("trans_id", "card_num", "trans_date")


# ---- stored histories and lookups --------------------------------------------------
def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators.scd import current_versions as open_versions

    configure(spark)
    t = open_versions(tables.read_terminal_versions(spark, data_dir)).select(
        F.lit("terminal").alias("entity"), F.col("terminal_key").alias("version_key"),
        F.col("terminal_id").alias("natural_id"), "start_dt")
    c = open_versions(tables.read_client_versions(spark, data_dir)).select(
        F.lit("client").alias("entity"), F.col("client_key").alias("version_key"),
        F.col("client_id").alias("natural_id"), "start_dt")
    return t.unionByName(c)


def scd2_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators.scd import history_check

    configure(spark)
    return (history_check(tables.read_terminal_versions(spark, data_dir), "terminal", "terminal_id", "terminal_key")
            .unionByName(history_check(tables.read_client_versions(spark, data_dir), "client", "client_id",
                                       "client_key")))


def client_as_of_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (trans_id, trans_date, client) of the feed with the client version valid at that time."""
    configure(spark)
    feed = tables.read_card_feed(spark, data_dir).select("trans_id", "trans_date", "client").distinct()
    versions = tables.read_client_versions(spark, data_dir).select(
        F.col("client_id").alias("client"), "client_key", "start_dt", "end_dt", "passport_valid_to", "phone")
    valid = (feed.join(versions, "client")
             .where((F.col("start_dt") <= F.col("trans_date"))
                    & (F.col("end_dt").isNull() | (F.col("trans_date") < F.col("end_dt"))))
             .groupBy("trans_id", "trans_date", "client")
             .agg(F.max(F.struct("start_dt", "client_key", "passport_valid_to", "phone")).alias("_v")))
    return (feed.join(valid, ["trans_id", "trans_date", "client"], "left")
            .select("trans_id", "trans_date", "client", F.col("_v.client_key").alias("client_key"),
                    F.col("_v.start_dt").alias("version_start"), F.col("_v.passport_valid_to").alias("passport_valid_to"),
                    F.col("_v.phone").alias("version_phone")))


def client_dimension_as_of(spark: SparkSession, data_dir: str,
                           at: dt.datetime = dt.datetime(2025, 3, 15)) -> DataFrame:
    from ledgerlake.operators.scd import as_of
    from ledgerlake.schemas import CLIENT_ATTRS

    wh = _warehouse(spark, data_dir)
    return as_of(wh.client_history, "client_id", "client_key", CLIENT_ATTRS, at).select(
        "client_id", "client_key", *CLIENT_ATTRS, "start_dt")


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators.scd import detect_changes as new_tuples

    configure(spark)
    feed = tables.read_card_feed(spark, data_dir).withColumnRenamed("terminal", "terminal_id")
    cols = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]
    return new_tuples(feed, tables.read_terminal_versions(spark, data_dir), cols)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients of the feed without stored history, keyed max(client_key)+1 .. +n in client order."""
    from ledgerlake.operators.keys import assign_keys, max_key

    configure(spark)
    stored = tables.read_client_versions(spark, data_dir)
    new = (tables.read_card_feed(spark, data_dir).select(F.col("client").alias("client_id"))
           .where(F.col("client_id").isNotNull()).distinct()
           .join(stored.select("client_id"), "client_id", "left_anti"))
    return assign_keys(new, ["client_id"], "client_key", start=max_key(stored, "client_key") + 1) \
        .select("client_id", "client_key")


def terminal_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each terminal version opened by a load: insert or update, and the attributes it changed."""
    from pyspark.sql import Window

    from ledgerlake.schemas import TERMINAL_ATTRS

    wh = _warehouse(spark, data_dir)
    v = wh.terminals.versions
    w = Window.partitionBy("terminal_id").orderBy("start_dt", "terminal_key")
    prev = F.lag(F.struct(*TERMINAL_ATTRS)).over(w)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(a).eqNullSafe(F.col(f"_prev.{a}")), F.lit(a)) for a in TERMINAL_ATTRS]))
    return (v.withColumn("_prev", prev).where(F.col("created_file").isNotNull())
            .select("terminal_id", F.col("start_dt").alias("valid_from"),
                    F.when(F.col("_prev").isNull(), "insert").otherwise("update").alias("change_kind"),
                    F.when(F.col("_prev").isNull(), F.array().cast("array<string>")).otherwise(changed)
                    .alias("changed")))


def card_holder_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded card's current holder, through its open card, account and client versions."""
    from ledgerlake.functions.columns import fio

    wh = _warehouse(spark, data_dir)
    cards = (wh.card_history.where(F.col("end_dt").isNull()).groupBy("card_num")
             .agg(F.max(F.struct("start_dt", "card_key", "account_key")).alias("_c"))
             .select("card_num", F.col("_c.account_key").alias("account_key")))
    accounts = wh.account_history.select("account_key", "client_key")
    clients = wh.client_history.select("client_key", F.col("passport_num").alias("passport"),
                                       fio().alias("fio"), "phone")
    return (cards.join(accounts, "account_key", "left").join(clients, "client_key", "left")
            .select("card_num", "passport", "fio", "phone"))


def expiring_documents_watchlist(spark: SparkSession, data_dir: str, day=None, horizon_days: int = 30,
                                 active_days: int = 7) -> DataFrame:
    """Clients active in the week up to D whose current passport expires within 30 days after D."""
    from ledgerlake.functions.columns import fio

    wh = _warehouse(spark, data_dir)
    d = fraud.resolve_day(wh.loaded, day)
    end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
    recent = wh.loaded.where(F.col("trans_date") < F.lit(end).cast("timestamp_ntz"))
    active = (recent.groupBy(F.col("client").alias("client_id"))
              .agg(F.max("trans_date").alias("last_trans"))
              .where(F.to_date("last_trans") >= F.lit(d - dt.timedelta(days=active_days - 1))))
    cur = wh.client_current().where(
        (F.col("passport_valid_to") >= F.lit(d + dt.timedelta(days=1)))
        & (F.col("passport_valid_to") <= F.lit(d + dt.timedelta(days=horizon_days))))
    return (active.join(cur, "client_id")
            .select("client_id", "passport_num", "passport_valid_to", fio().alias("fio"), "phone", "last_trans"))


def expiry_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expiry band of each account contract end and client passport expiry.

    The bounds come from the first file's accepted rows (the file that
    creates the warehouse); the cut is the end of the period.
    """
    from ledgerlake.functions.columns import expiry_band

    wh = _warehouse(spark, data_dir)
    first_file = wh.feed.agg(F.min("source_file").alias("f")).first()["f"]
    cut = wh.period[1]
    first = wh.accepted.where(F.col("source_file") == first_file).agg(
        F.min("valid_to").alias("a_lo"), F.max("valid_to").alias("a_hi"),
        F.min("passport_valid_to").alias("c_lo"), F.max("passport_valid_to").alias("c_hi")).first()
    parts = []
    for entity, key, col, lo, hi in (("account", "account_num", "valid_to", first["a_lo"], first["a_hi"]),
                                     ("client", "client", "passport_valid_to", first["c_lo"], first["c_hi"])):
        parts.append(wh.loaded.select(F.lit(entity).alias("entity"), F.col(key).alias("natural_id"),
                                      F.col(col).alias("expiry")).distinct().withColumn("band", expiry_band("expiry", lo, cut, hi)))
    return parts[0].unionByName(parts[1])


def daily_fact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators.activity import daily_fact_partitions as per_day

    return per_day(_loaded(spark, data_dir))


# ---- activity -------------------------------------------------------------------
def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded transactions: the warehouse's staged table (validated and de-duplicated once)."""
    return _warehouse(spark, data_dir).loaded


def _activity(name):
    from ledgerlake.operators import activity

    fn = getattr(activity, name)

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_loaded(spark, data_dir))

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


daily_turnover = _activity("daily_turnover")
terminal_decline_rates = _activity("terminal_decline_rates")
city_daily_activity = _activity("city_daily_activity")
top_terminals_by_turnover = _activity("top_terminals_by_turnover")
client_activity_profile = _activity("client_activity_profile")
amount_outliers = _activity("amount_outliers")
impossible_travel_pairs = _activity("impossible_travel_pairs")
velocity_bursts = _activity("velocity_bursts")
card_account_moves = _activity("card_account_moves")
card_sessions = _activity("card_sessions")


def approx_distinct_cards_per_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators import approx

    return approx.approx_distinct_cards_per_terminal(_loaded(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators import approx

    return approx.approx_amount_quantiles(_loaded(spark, data_dir))


def approx_top_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators import approx

    return approx.approx_top_terminals(_loaded(spark, data_dir))


def review_sample_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators import approx

    return approx.review_sample_by_day(_loaded(spark, data_dir))


def shared_identity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators import identity

    return identity.shared_identity_documents(_loaded(spark, data_dir))


def identity_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators import identity

    return identity.identity_link_components(_loaded(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators import identity

    return identity.name_variants(_loaded(spark, data_dir))


# ---- investigation cases ---------------------------------------------------------
def case_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators import cases

    configure(spark)
    return cases.case_label_conflicts(tables.read_case_outcomes(spark, data_dir))


def case_to_transaction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators import cases

    return cases.case_to_transaction_match(tables.read_case_outcomes(spark, data_dir), _loaded(spark, data_dir))


def common_point_of_compromise(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators import cases

    return cases.common_point_of_compromise(tables.read_case_outcomes(spark, data_dir), _loaded(spark, data_dir))


def fraud_report_backfill(spark: SparkSession, data_dir: str, report_ts: dt.datetime | None = None) -> DataFrame:
    """The daily report of every day of the period, computed in one pass."""
    wh = _warehouse(spark, data_dir)
    ts_of = (lambda d: F.lit(report_ts).cast("timestamp_ntz")) if report_ts else \
        (lambda d: F.to_timestamp_ntz(F.date_add(d, 1)))
    return fraud.fraud_report_all_days(wh, ts_of).select("report_day", *fraud.REPORT_COLUMNS)


def rule_precision_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators import cases

    wh = _warehouse(spark, data_dir)
    hits = fraud.fraud_report_all_days(wh, lambda d: F.to_timestamp_ntz(F.date_add(d, 1)))
    return cases.rule_precision_by_label(hits, tables.read_case_outcomes(spark, data_dir))


def create_warehouse(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Create the warehouse tables for the period that the first feed file opens, and describe them as read back."""
    import uuid

    from ledgerlake.plans.loader import StoredWarehouse
    from ledgerlake.session import scratch_dir

    feed = _feed(spark, data_dir)
    warehouse = StoredWarehouse(spark, path or scratch_dir(spark, f"warehouse-{uuid.uuid4().hex}"), quality.feed_period(feed))
    warehouse.create(feed)
    return warehouse.describe()


def load_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file, in load order: rows read, rejected, loaded and skipped."""
    wh = _warehouse(spark, data_dir)
    read = wh.feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_read"))
    rejected = (wh.flagged.where(F.size(quality.RULES_COL) > 0).groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("rows_rejected")))
    loaded = wh.loaded.groupBy("source_file").agg(F.count(F.lit(1)).alias("facts_loaded"))
    out = (wh.files.join(read, "source_file", "left").join(rejected, "source_file", "left")
           .join(loaded, "source_file", "left").na.fill(0, ["rows_read", "rows_rejected", "facts_loaded"]))
    return out.select("source_file", "load_ts", F.col("rows_read").cast("long"),
                      F.col("rows_rejected").cast("long"), F.col("facts_loaded").cast("long"),
                      (F.col("rows_read") - F.col("rows_rejected") - F.col("facts_loaded")).cast("long")
                      .alias("rows_skipped"))


def investigation_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose fraud hits no investigation has taken up yet, with the holder to contact."""
    from ledgerlake.operators import cases

    wh = _warehouse(spark, data_dir)
    hits = fraud.fraud_report_all_days(wh, lambda d: F.to_timestamp_ntz(F.date_add(d, 1)))
    return cases.investigation_worklist(hits, tables.read_case_outcomes(spark, data_dir), wh.loaded,
                                        card_holder_lookup(spark, data_dir)).select(
        "card_num", "hits", "fraud_types", "first_hit", "last_hit", "amount", "passport", "fio", "phone")


def case_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evidence for every investigation case on one row."""
    from ledgerlake.operators import cases

    wh = _warehouse(spark, data_dir)
    hits = fraud.fraud_report_all_days(wh, lambda d: F.to_timestamp_ntz(F.date_add(d, 1)))
    return cases.case_dossiers(tables.read_case_outcomes(spark, data_dir), hits, wh.loaded, card_holder_lookup(spark, data_dir))


# ---- later changes to what was loaded or reported ------------------------------------
def fraud_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits that each day's report gained or lost after it was first issued."""
    return fraud.report_revisions(_warehouse(spark, data_dir))


def fraud_report_view(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 3, 28),
                      report_path: str | None = None) -> DataFrame:
    """The stored report of ``day`` after it was run again one and three days later, over what was loaded by then."""
    import uuid

    from ledgerlake.plans.report import store_report
    from ledgerlake.session import scratch_dir

    wh = _warehouse(spark, data_dir)
    path = report_path or scratch_dir(spark, f"report-{uuid.uuid4().hex}")

    def run(reported: dt.date, on: dt.date) -> DataFrame:
        report = fraud.fraud_report(wh.loaded_up_to(on), reported, dt.datetime.combine(on, dt.time(23)))
        return store_report(report, path, day=reported)

    before = day - dt.timedelta(days=1)
    run(before, before)
    for later in (0, 1, 3):
        view = run(day, day + dt.timedelta(days=later))
    return view


def apply_transaction_corrections(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Transactions with the values that later files corrected, stored by their present day."""
    import uuid

    from ledgerlake.plans.storage import store_by_day
    from ledgerlake.session import scratch_dir

    corrected = quality.corrected_transactions(_warehouse(spark, data_dir).accepted)
    return store_by_day(corrected, path or scratch_dir(spark, f"corrected-{uuid.uuid4().hex}")).drop("trans_day")


def monthly_period_load(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the feed into one period per calendar month, stored by day, and summarise each period."""
    import uuid

    from ledgerlake.plans.storage import store_by_day
    from ledgerlake.session import scratch_dir

    loaded = quality.new_transactions(_feed(spark, data_dir), None, None).select(*STAGED_COLUMNS)
    stored = store_by_day(loaded.withColumn("period_start", F.trunc("trans_date", "month")),
                          path or scratch_dir(spark, f"periods-{uuid.uuid4().hex}"), "period_start")
    return quality.period_summary(stored)


def quarantine_reload(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Transactions that load once spelling and phone format of rejected rows are repaired.

    They are stored by day in ``facts`` below ``path``, a new folder, and
    rows that still break a rule in ``quarantine`` with their rules.
    """
    import uuid

    from ledgerlake.plans.storage import store_by_day
    from ledgerlake.session import checkpoint, scratch_dir

    feed = _feed(spark, data_dir)
    period = quality.feed_period(feed)
    path = path or scratch_dir(spark, f"reload-{uuid.uuid4().hex}")
    repaired = checkpoint(quality.flag_repaired(feed, *period))
    quality.split_valid(repaired)[1].write.parquet(f"{path}/quarantine")
    more = repaired.where(quality.FIRST_COL)
    return store_by_day(more.select(*STAGED_COLUMNS), f"{path}/facts").select(*STAGED_COLUMNS)


def withdraw_feed_file(spark: SparkSession, data_dir: str, source_file: str = "txn_20250314.csv") -> DataFrame:
    """What changes in the loaded transactions when a feed file is withdrawn."""
    from ledgerlake.plans.variants import changed_by_withdrawal

    return changed_by_withdrawal(_warehouse(spark, data_dir), source_file)


# ---- raw uploads ----------------------------------------------------------------------
def read_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.sources import csv_feed

    configure(spark)
    return csv_feed.read_feed_csv(tables.read_feed_lines(spark, data_dir))


def load_both_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of feed files and raw uploads, loaded into one warehouse, with the start of their bound versions."""
    from ledgerlake.plans.variants import facts_of_both_channels
    from ledgerlake.sources.csv_feed import parse_feed_lines

    feed = _feed(spark, data_dir)
    uploads = parse_feed_lines(tables.read_feed_lines(spark, data_dir), either_time_order=True).where(F.col("reason").isNull())
    return facts_of_both_channels(feed, uploads, tables.read_terminal_versions(spark, data_dir),
                                  tables.read_client_versions(spark, data_dir)).select(
        "trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal", "source_file", "card_start", "terminal_start")


def malformed_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.sources import csv_feed

    configure(spark)
    return csv_feed.malformed_feed_lines(tables.read_feed_lines(spark, data_dir))


def repair_day_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repair_day_month(read_feed_csv(spark, data_dir)).select(
        "source_file", "line_no", "trans_date", "repaired")


# ---- stored warehouse ---------------------------------------------------------------
def table_profile(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write every warehouse table and return the profile (rows, bytes, last operation) of each."""
    import uuid

    from ledgerlake.plans.storage import write_and_profile
    from ledgerlake.session import scratch_dir

    wh = _warehouse(spark, data_dir)
    root = warehouse_root or scratch_dir(spark, f"warehouse-{uuid.uuid4().hex}")
    day = F.to_date("trans_date").alias("trans_day")
    tables_ = {
        "fact_transactions": (wh.fact_transactions_keyed().withColumn("trans_day", day), ["trans_day"]),
        "fact_transactions_for_scd1": (wh.fact_transactions_natural().withColumn("trans_day", day), ["trans_day"]),
        "dim_terminals_hist": (wh.terminal_history, None),
        "dim_cards_directory": (wh.card_directory.select("card_dir_key", "card_num"), None),
        "dim_cards_hist": (wh.card_history, None),
        "dim_accounts_hist": (wh.account_history, None),
        "dim_clients_hist": (wh.client_history, None),
        "dim_terminals": (wh.terminal_current(), None),
        "dim_cards": (wh.card_current(), None),
        "dim_accounts": (wh.account_current(), None),
        "dim_clients": (wh.client_current(), None),
    }
    last_load = wh.files.agg(F.max("load_ts").alias("t")).first()["t"]
    return write_and_profile(spark, root, tables_, last_load).select(
        "table_name", "count_rows", "size_t", "operation", "date_last_operation")


def fraud_score_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the fraud classifier on case outcomes, store it with its hold-out AUC, return the scores.

    Each transaction is judged by what its own row said, never by versions that later rows opened.
    """
    import uuid

    from ledgerlake.operators import model
    from ledgerlake.session import scratch_dir

    wh = _warehouse(spark, data_dir)
    result = model.train_and_score(wh.loaded, tables.read_case_outcomes(spark, data_dir))
    target = model_dir or scratch_dir(spark, f"fraud-model-{uuid.uuid4().hex}")
    model.save(result, target)
    return spark.read.parquet(f"{target}/scores")
