"""The stored warehouse: tables created when missing, and feed files loaded into them one at a time.

Every write of a load carries its number, which ``attempts`` takes down first.
The row in ``loads`` is written last and makes the load visible: readers skip
what a stopped load left, and the next attempt has a number of its own.  Facts lie in a folder
per transaction day, dimensions in a snapshot per load, those of accounts and
clients by the time their contract or passport expires.  One writer at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F, types as T

from ledgerlake.functions.columns import expiry_band, file_day, load_time
from ledgerlake.operators import fraud, quality
from ledgerlake.operators.scd import latest_per_key
from ledgerlake.plans.report import store_report
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import (
    AMOUNT_TYPE, CLIENT_ATTRS, CLIENT_VERSION_SCHEMA, FACT_COLUMNS, STAGED_COLUMNS, STAGED_SCHEMA, TERMINAL_ATTRS,
    TERMINAL_VERSION_SCHEMA,
)
from ledgerlake.session import checkpoint

KEY_BITS = 48
ID_DIGITS = 4
VERSION_TABLES = ("dim_terminals_hist", "dim_clients_hist", "dim_accounts_hist", "dim_cards_hist")
DIMENSIONS = ("terminals", "clients", "accounts", "cards")


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "date": T.DateType(),
          "timestamp_ntz": T.TimestampNTZType(), "amount": AMOUNT_TYPE}


def _schema(columns: str) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _current(versions: T.StructType) -> T.StructType:
    """A current-state table: the attributes of a history by natural key, and when they began and changed."""
    return T.StructType([*versions.fields[1:-2], *_schema("create_dt timestamp_ntz, update_dt timestamp_ntz").fields])


_AUDIT = _schema("quality_update bigint, quality_insert bigint, dt_update timestamp_ntz")
_FACT = "trans_id string, trans_date timestamp_ntz, {} oper_type string, amt amount, oper_result string, {}"

# The declared columns of every table.
TABLES = {
    "fact_transactions": _schema(_FACT.format("card_key bigint,", "terminal_key bigint")),
    "fact_transactions_for_scd1": _schema(_FACT.format("card_num string,", "terminal string")),
    "dim_terminals_hist": TERMINAL_VERSION_SCHEMA,
    "dim_cards_directory": _schema("card_dir_key bigint, card_num string"),
    "dim_cards_hist": _schema("card_key bigint, card_dir_key bigint, account_key bigint, start_dt timestamp_ntz, end_dt timestamp_ntz"),
    "dim_accounts_hist": _schema("account_key bigint, account_num string, valid_to date, client_key bigint, "
                                 "start_dt timestamp_ntz, end_dt timestamp_ntz"),
    "dim_clients_hist": CLIENT_VERSION_SCHEMA,
    "dim_terminals": _current(TERMINAL_VERSION_SCHEMA),
    "dim_cards": _schema("card_num string, account_num string, create_dt timestamp_ntz, update_dt timestamp_ntz"),
    "dim_accounts": _schema("account_num string, valid_to date, client_id string, create_dt timestamp_ntz, update_dt timestamp_ntz"),
    "dim_clients": _current(CLIENT_VERSION_SCHEMA),
    "report": _schema("fraud_dt timestamp_ntz, passport string, fio string, phone string, fraud_type string, report_dt timestamp_ntz"),
    "meta_table": _schema("table_id bigint, schemaname string, table_name string, usename string, part_distribution string, "
                          "last_vacuum timestamp_ntz, size_t bigint, count_rows bigint, operation string, type_operation string, "
                          "date_last_operation timestamp_ntz"),
    "meta_terminals": _AUDIT, "meta_cards": _AUDIT, "meta_accounts": _AUDIT, "meta_clients": _AUDIT,
}

# Tables that loads need besides: the ids loaded so far, rejected rows with their rules, statistics
# of each file's columns, the dates that divide a table, the loads begun, and those finished.
OWN_TABLES = {
    "loaded_ids": _schema("trans_id string"),
    "quarantine": T.StructType([*STAGED_SCHEMA.fields, T.StructField("rules", T.ArrayType(T.StringType()))]),
    "file_statistics": T.StructType([
        *_schema("column_name string, rows bigint, nulls bigint").fields, T.StructField("distinct_sketch", T.BinaryType()),
        *_schema("min_value string, max_value string").fields, T.StructField("is_number", T.BooleanType())]),
    "ranges": _schema("table_name string, range_column string, range_start date, range_end date"),
    "attempts": _schema("source_file string"),
    "loads": _schema("source_file string, load_ts timestamp_ntz, rows_read bigint, rows_rejected bigint, facts_loaded bigint"),
}

# What divides a table into folders, besides the load.
FOLDERS = {"fact_transactions": "trans_day date", "fact_transactions_for_scd1": "trans_day date", "loaded_ids": "id_part string",
           "report": "fraud_day date, fraud_code string"}
EXPIRES = {"dim_accounts_hist": "valid_to", "dim_accounts": "valid_to", "dim_clients_hist": "passport_valid_to",
           "dim_clients": "passport_valid_to"}
FOLDERS |= dict.fromkeys(EXPIRES, "expiry_band string")
SNAPSHOTS = {*VERSION_TABLES, "dim_terminals", "dim_cards", "dim_accounts", "dim_clients", "meta_table"}
PROFILED = [name for name in TABLES if name.startswith(("fact_", "dim_"))]


def current_keys(versions: DataFrame, key: str, version_key: str) -> DataFrame:
    """Per natural key the version open now, the latest if there are several: ``key``, ``version_key``."""
    return (versions.where(F.col("end_dt").isNull()).groupBy(key).agg(F.max(F.struct("start_dt", version_key)).alias("_v"))
            .select(key, F.col(f"_v.{version_key}").alias(version_key)))


def together(*steps: Callable[[], object]) -> None:
    """Run steps that don't need each other at the same time; an error in one is raised when all have ended."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for running in [pool.submit(step) for step in steps]:
            running.result()


def resolved(key: str, of: str) -> Column:
    """The key, or an error that stops the load when the lookup found none."""
    return F.coalesce(F.col(key), F.raise_error(F.concat(F.lit(f"no {key} for "), F.col(of))).cast("long")).alias(key)


class StoredWarehouse:
    """A warehouse in the folder ``root`` for the transactions of one period."""

    def __init__(self, spark: SparkSession, root: str, period: tuple[dt.date, dt.date]):
        self.spark, self.root, self.period = spark, root, period

    # ---- tables -----------------------------------------------------------------
    def create(self, feed: DataFrame) -> None:
        """Create the tables that are missing, empty; those that exist stay as they are.

        The accepted rows of the first file of ``feed`` give the bounds of the
        expiry dates by which accounts and clients are divided.
        """
        together(*(lambda n=name, s=schema: self.spark.createDataFrame([], s).write.mode("ignore").parquet(f"{self.root}/{n}")
                   for name, schema in {**TABLES, **OWN_TABLES}.items()))
        if self.ranges():
            return
        first = feed.where(F.col("source_file") == feed.agg(F.min("source_file")).first()[0])
        dates = sorted(set(EXPIRES.values()))
        bounds = quality.accepted_feed_rows(first, *self.period).agg(
            *[F.struct(F.min(c), F.max(c)).alias(c) for c in dates]).first()
        rows = [(name, "trans_date", *self.period) for name in ("fact_transactions", "fact_transactions_for_scd1")]
        rows += [("report", "fraud_dt", *self.period), *((name, column, *bounds[column]) for name, column in EXPIRES.items())]
        self._write(self.spark.createDataFrame(rows, OWN_TABLES["ranges"]).coalesce(1), "ranges", 0)

    def ranges(self) -> dict:
        """The dates that divide tables, by table name: column, start and end."""
        return {r.table_name: r for r in self._stored("ranges").collect()}

    def describe(self) -> DataFrame:
        """Each table with the number of its declared columns and of its rows, and what range of dates divides it."""
        found, loads = None, self.finished()
        for name, schema in TABLES.items():
            row = self.read(name, loads).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(len(schema)).cast("long").alias("columns"), "rows")
            found = found.unionByName(row) if found else row
        return found.join(self._stored("ranges").drop("load"), "table_name", "left")

    def _stored(self, name: str) -> DataFrame:
        declared = {**TABLES, **OWN_TABLES}[name]
        folders = _schema(", ".join(filter(None, [FOLDERS.get(name), "load int" if name != "report" else None])))
        return self.spark.read.schema(T.StructType([*declared.fields, *folders.fields])).parquet(f"{self.root}/{name}")

    def loads(self) -> list:
        """The finished loads in order, one small row for each file."""
        return sorted(self._stored("loads").collect(), key=lambda r: r.load)

    def finished(self) -> list[int]:
        """The numbers of the finished loads, in order."""
        return [r.load for r in self.loads()]

    def read(self, name: str, loads: list[int] | None = None) -> DataFrame:
        """A table as it stands after the last finished load, or after the last of ``loads``."""
        if name == "report":
            return self._stored(name)
        loads = self.finished() if loads is None else loads
        return self._stored(name).where(F.col("load").isin(loads[-1:] if name in SNAPSHOTS else loads)).drop("load")

    def _write(self, df: DataFrame, name: str, load: int) -> None:
        folders = [f.name for f in _schema(FOLDERS[name]).fields] if name in FOLDERS else []
        columns = [*{**TABLES, **OWN_TABLES}[name].fieldNames(), *folders]
        if name in EXPIRES:
            own = self._bounds[name]
            df = df.withColumn("expiry_band", expiry_band(own.range_column, own.range_start, self.period[1], own.range_end))
        (df.select(*columns, F.lit(load).alias("load")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*folders, "load").parquet(f"{self.root}/{name}"))

    @cached_property
    def _bounds(self) -> dict:
        return self.ranges()

    def start(self, feed: DataFrame, terminals: DataFrame, clients: DataFrame) -> None:
        """Create the warehouse and take over the histories held before the first file, unless that was done."""
        self.create(feed)
        if not self.finished():
            self._write(terminals, "dim_terminals_hist", 0)
            self._write(clients, "dim_clients_hist", 0)
            self._store_current([0])
            self._profile([], 0)
            self._finish(0, None, 0, 0, 0)

    def _finish(self, load: int, source_file: str | None, read: int, rejected: int, loaded: int) -> None:
        row = self.spark.createDataFrame([(source_file, read, rejected, loaded)],
                                         "source_file string, rows_read bigint, rows_rejected bigint, facts_loaded bigint")
        self._write(row.coalesce(1).withColumn("load_ts", load_time("source_file")), "loads", load)

    # ---- one load -----------------------------------------------------------------
    def load_file(self, rows: DataFrame, source_file: str, quarantine: bool = False) -> int:
        """Load all rows of one feed file, or nothing; return how many transactions were new.

        A row that breaks a rule fails the load; with ``quarantine`` such rows
        are stored with their rules and the others load.  A file that was
        loaded before adds nothing, as each of its ids is known.
        """
        done = self.finished()
        load = self._stored("attempts").agg(F.coalesce(F.max("load"), F.lit(0))).first()[0] + 1
        self._write(self.spark.range(1).coalesce(1).select(F.lit(source_file).alias("source_file")), "attempts", load)
        counts = Observation()
        broken = F.size(quality.RULES_COL) > 0
        flagged = checkpoint(quality.flag_violations(rows, *self.period).observe(
            counts, F.count(F.lit(1)).alias("read"), F.count_if(broken).alias("rejected")))
        read, rejected = counts.get["read"], counts.get["rejected"]
        accepted, bad = quality.split_valid(flagged)
        if rejected and not quarantine:
            rules = sorted({r[0] for r in bad.select(F.explode("rules")).distinct().collect()})
            raise ValueError(f"{source_file}: {rejected} of {read} rows break {', '.join(rules)}")
        if rejected:
            self._write(bad, "quarantine", load)
        found = Observation()
        new = checkpoint(self._unseen(accepted.dropDuplicates(["trans_id"]), done).observe(found, F.count(F.lit(1)).alias("loaded")))
        loaded = found.get["loaded"]
        if loaded:
            self._load_dimensions(new, source_file, done, load)
            self._load_facts(new, done, load)
        else:
            together(*(lambda t=table: self._write(self.read(t, done), t, load) for table in VERSION_TABLES))
        self._store_current([*done, load])
        together(lambda: self._audit(source_file, done, load), lambda: self._profile(done, load),
                 lambda: self._write(quality.partial_statistics(flagged, STAGED_COLUMNS), "file_statistics", load))
        self._finish(load, source_file, read, rejected, loaded)
        return loaded

    def _unseen(self, accepted: DataFrame, done: list[int]) -> DataFrame:
        """Rows whose id no earlier load holds.

        Ids are stored by their leading digits.  They are handed out in
        ascending order, so a file reads few of these folders, however many
        there are.
        """
        part = F.expr(f"left(trans_id, greatest(length(trans_id) - {ID_DIGITS}, 0))")
        dated = accepted.withColumn("id_part", part)
        parts = [r[0] for r in dated.select("id_part").distinct().limit(1001).collect()]
        known = self.read("loaded_ids", done)
        if len(parts) <= 1000:
            known = known.where(F.col("id_part").isin(parts))
        return dated.join(known, ["id_part", "trans_id"], "left_anti").select(*STAGED_COLUMNS, "id_part")

    def _versions(self, table: str, incoming: DataFrame, key: str, attrs: list[str], source_file: str, done: list[int],
                  load: int) -> DataFrame:
        """Store the next snapshot of a history and return it.

        A key without an open version, or with other attributes than its
        latest open one, gets a new version; what was open closes.  Version keys
        carry the number of the load, so they never repeat.
        """
        before, version_key = self.read(table, done), TABLES[table].fieldNames()[0]
        latest = (before.where(F.col("end_dt").isNull()).groupBy(key)
                  .agg(F.max(F.struct("start_dt", version_key, F.struct(*attrs).alias("is"))).alias("_open")))
        changed = (incoming.join(latest, key, "left").where(F.col("_open").isNull() | ~F.struct(*attrs).eqNullSafe(F.col("_open.is")))
                   .select(key, *attrs))
        at = load_time(F.lit(source_file))
        closed = (before.join(changed.select(key, F.lit(True).alias("_changed")), key, "left")
                  .withColumn("end_dt", F.when(F.col("end_dt").isNull() & F.col("_changed"), at).otherwise(F.col("end_dt"))))
        opened = (changed.withColumn(version_key, F.lit(load << KEY_BITS) + F.monotonically_increasing_id())
                  .withColumn("start_dt", at).withColumn("end_dt", F.lit(None).cast("timestamp_ntz")))
        columns = TABLES[table].fieldNames()
        self._write(closed.select(*columns).unionByName(opened.select(*columns)), table, load)
        return self.read(table, [load])

    def _load_dimensions(self, new: DataFrame, source_file: str, done: list[int], load: int) -> None:
        """Terminals, card directory, clients, accounts, cards: each sees the versions that the one before has opened."""
        def latest(key: str, attrs: list[str], alias: str | None = None) -> DataFrame:
            return latest_per_key(new, key, attrs, by_file=False, key_alias=alias)

        cards = new.select("card_num").distinct().join(self.read("dim_cards_directory", done), "card_num", "left_anti")
        numbered = cards.withColumn("card_dir_key", F.lit(load << KEY_BITS) + F.monotonically_increasing_id())
        together(
            lambda: self._versions("dim_terminals_hist", latest("terminal", TERMINAL_ATTRS, "terminal_id"), "terminal_id",
                                   TERMINAL_ATTRS, source_file, done, load),
            lambda: self._write(numbered, "dim_cards_directory", load),
            lambda: self._versions("dim_clients_hist", latest("client", CLIENT_ATTRS, "client_id"), "client_id",
                                   CLIENT_ATTRS, source_file, done, load))
        clients = self.read("dim_clients_hist", [load])
        holders = current_keys(clients, "client_id", "client_key").withColumnRenamed("client_id", "client")
        accounts = self._versions("dim_accounts_hist", latest("account_num", ["valid_to", "client"]).join(holders, "client", "left"),
                                  "account_num", ["valid_to", "client_key"], source_file, done, load)
        held = (latest("card_num", ["account_num"]).join(current_keys(accounts, "account_num", "account_key"), "account_num", "left")
                .join(self.read("dim_cards_directory", [*done, load]), "card_num"))
        self._versions("dim_cards_hist", held, "card_dir_key", ["account_key"], source_file, done, load)

    def _load_facts(self, new: DataFrame, done: list[int], load: int) -> None:
        """Append to both fact tables by day, with the versions open now, and remember the ids."""
        first, end = (F.lit(day) for day in self.period)
        day = F.to_date("trans_date")
        dated = new.withColumn("trans_day", F.when((day >= first) & (day < end), day).otherwise(
            F.raise_error(F.concat(F.lit("outside the period: "), F.col("trans_date").cast("string"))).cast("date")))
        cards = (self.read("dim_cards_directory", [*done, load])
                 .join(current_keys(self.read("dim_cards_hist", [load]), "card_dir_key", "card_key"), "card_dir_key"))
        terminals = (current_keys(self.read("dim_terminals_hist", [load]), "terminal_id", "terminal_key")
                     .withColumnRenamed("terminal_id", "terminal"))
        keyed = dated.join(cards, "card_num", "left").join(terminals, "terminal", "left").select(
            "trans_id", *[c for c in FACT_COLUMNS if c not in ("card_num", "terminal")], "trans_day",
            resolved("card_key", "card_num"), resolved("terminal_key", "terminal"))
        together(lambda: self._write(keyed, "fact_transactions", load),
                 lambda: self._write(dated, "fact_transactions_for_scd1", load),
                 lambda: self._write(new, "loaded_ids", load))

    def _audit(self, source_file: str, done: list[int], load: int) -> None:
        """Per dimension: the keys that got a version in this load, by whether they had an open one."""
        parts = []
        for dimension, table in zip(DIMENSIONS, VERSION_TABLES, strict=True):
            version_key, key = TABLES[table].fieldNames()[:2]
            opened = self.read(table, [load]).where(F.shiftright(version_key, KEY_BITS) == load).select(key)
            was_open = self.read(table, done).where(F.col("end_dt").isNull()).select(key, F.lit(1).alias("_open")).distinct()
            parts.append(opened.join(was_open, key, "left").agg(
                F.count("_open").alias("quality_update"), F.count_if(F.col("_open").isNull()).alias("quality_insert"))
                .withColumn("dimension", F.lit(dimension)))
        counts = checkpoint(parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
                            .withColumn("dt_update", load_time(F.lit(source_file))).coalesce(1))
        together(*(lambda d=dimension: self._write(counts.where(F.col("dimension") == d), f"meta_{d}", load) for dimension in DIMENSIONS))

    def _profile(self, done: list[int], load: int) -> None:
        """Bring the profile up to date: rows, bytes and last write of each table.

        Only what this load has written is measured.  It replaces the last
        snapshot of a table, or adds to what is there.
        """
        files, about = None, []
        for number, name in enumerate(PROFILED, 1):
            file = F.col("_metadata")
            written = self._stored(name).where(F.col("load") == load).select(
                F.lit(name).alias("table_name"), file.file_path.alias("path"), file.file_size.alias("size"),
                file.file_modification_time.cast("timestamp_ntz").alias("at"))
            files = files.unionByName(written) if files else written
            folder = FOLDERS.get(name, "load").split()[0]
            about.append((number, self.root, name, folder, "overwrite" if name in SNAPSHOTS else "append", "TABLE"))
        now = (files.groupBy("table_name", "path").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size"), F.max("at").alias("at"))
               .groupBy("table_name").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), F.max("at").alias("at")))
        before = self.read("meta_table", done).select(
            "table_name", F.col("count_rows").alias("n_before"), F.col("size_t").alias("size_before"), F.col("date_last_operation").alias("at_before"))
        kept = F.when(F.col("operation") == "append", 1).otherwise(0)

        def total(new: str, old: str) -> Column:
            return F.coalesce(new, F.lit(0)) + kept * F.coalesce(old, F.lit(0))

        profile = (self.spark.createDataFrame(about, "table_id bigint, schemaname string, table_name string, part_distribution string, "
                                                     "operation string, type_operation string")
                   .join(now, "table_name", "left").join(before, "table_name", "left")
                   .withColumns({"usename": F.current_user(), "last_vacuum": F.lit(None).cast("timestamp_ntz"),
                                 "size_t": total("size", "size_before"), "count_rows": total("n", "n_before"),
                                 "date_last_operation": F.coalesce("at", "at_before")}))
        self._write(profile.coalesce(1), "meta_table", load)

    def statistics(self) -> DataFrame:
        """Per column of the loaded files: rows, nulls, distinct values (estimated), smallest and largest value."""
        return quality.merged_statistics(self.read("file_statistics"))

    # ---- many loads -----------------------------------------------------------------
    def load_feed(self, feed: DataFrame, quarantine: bool = False) -> None:
        """Load every file of ``feed`` that was not loaded yet, in ascending name order."""
        done = {r.source_file for r in self.loads()}
        for name in sorted(r[0] for r in feed.select("source_file").distinct().collect()):
            if name not in done:
                self.load_file(feed.where(F.col("source_file") == name), name, quarantine)

    def tables(self, day: dt.date | None = None, loads: list[int] | None = None) -> Warehouse:
        """The stored histories and facts for reports; with ``day`` only the facts of that day and the one before are read."""
        loads = loads or self.finished()
        stored = Warehouse(None, None, None, self.period)
        stored.terminal_history, stored.client_history, stored.account_history = (
            self.read(name, loads).select(*TABLES[name].fieldNames()) for name in VERSION_TABLES[:3])
        stored.card_history = self.read("dim_cards_hist", loads).join(self.read("dim_cards_directory", loads), "card_dir_key", "left")
        facts = self.read("fact_transactions", loads)
        if day:
            facts = facts.where(F.col("trans_day").between(F.lit(day - dt.timedelta(days=1)), F.lit(day)))
        stored.fact_keyed = facts.drop("trans_day").join(stored.card_history.select("card_key", "card_num"), "card_key", "left")
        return stored

    def _store_current(self, loads: list[int]) -> None:
        """Store the four current-state tables as of the last of ``loads``."""
        load, stored = loads[-1], self.tables(loads=loads)
        together(lambda: self._write(stored.terminal_current(), "dim_terminals", load),
                 lambda: self._write(stored.client_current(), "dim_clients", load),
                 lambda: self._write(stored.account_current(), "dim_accounts", load),
                 lambda: self._write(stored.card_current(), "dim_cards", load))

    def report(self, day: dt.date, report_ts: dt.datetime | None = None) -> DataFrame:
        """Issue the fraud report of ``day`` over what is loaded, in place of an earlier one, and return it as stored."""
        found = fraud.fraud_report(self.tables(day), day, report_ts or fraud.default_report_ts(day))
        return store_report(found, f"{self.root}/report", view_name=None, day=day)


class MonthlyWarehouses:
    """Stored warehouses that follow each other in the folder ``root``, one for each calendar month.

    A file whose latest transaction falls on the first day of a month opens
    that month with empty tables.  Earlier months stay as they are and can be
    read; loads go to the latest.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        spark.createDataFrame([], "opened_by string, month date").write.mode("ignore").parquet(f"{root}/months")

    def months(self) -> list[dt.date]:
        """The first days of the months opened so far, in order."""
        return sorted(r.month for r in self.spark.read.schema("opened_by string, month date").parquet(f"{self.root}/months").collect())

    def warehouse(self, month: dt.date | None = None) -> StoredWarehouse:
        """The warehouse of a month that has been opened, or of the latest."""
        start = month or self.months()[-1]
        return StoredWarehouse(self.spark, f"{self.root}/{start:%Y-%m}", (start, (start + dt.timedelta(days=31)).replace(day=1)))

    def _open(self, month: dt.date, rows: DataFrame, source_file: str) -> None:
        """Create a month's tables; the row that makes it the current one comes last, so a stop before it changes nothing."""
        none = (self.spark.createDataFrame([], schema) for schema in (TERMINAL_VERSION_SCHEMA, CLIENT_VERSION_SCHEMA))
        self.warehouse(month).start(rows, *none)
        (self.spark.createDataFrame([(source_file, month)], "opened_by string, month date").coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{self.root}/months"))

    def load_feed(self, feed: DataFrame, quarantine: bool = False) -> None:
        """Load every file that no month has loaded yet, in ascending name order.

        Rows dated after the day in their file's name open no month: they are
        errors, or belong to a later file.
        """
        months = self.months()
        done = {r.source_file for month in months for r in self.warehouse(month).loads()}
        in_time = F.when(F.to_date("trans_date") <= file_day("source_file"), F.col("trans_date"))
        latest = feed.groupBy("source_file").agg(F.to_date(F.max(in_time)).alias("day"), file_day("source_file").alias("named"))
        for name, day, named in sorted(latest.collect()):
            if name in done:
                continue
            rows = feed.where(F.col("source_file") == name)
            if not months or (day and day.day == 1 and day > months[-1]):
                months.append((day or named).replace(day=1))
                self._open(months[-1], rows, name)
            self.warehouse(months[-1]).load_file(rows, name, quarantine)
