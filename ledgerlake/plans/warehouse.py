"""The warehouse as it stands after every feed file has been loaded in order.

``Warehouse`` replays the whole sequence of file loads set-based (see
``ledgerlake.operators.scd``): validated and de-duplicated facts, the four
full-history dimensions with their cascade (client -> account -> card), the
card directory, and the facts keyed by the versions current when each row was
loaded.  Every table is a lazy DataFrame; the staged batch and each set of
new version keys are materialised once in the checkpoint folder, so a table
used by several later steps is not recomputed.
"""

from __future__ import annotations

import copy
import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.functions.columns import file_day, fio, load_time
from ledgerlake.operators import quality
from ledgerlake.operators.keys import assign_keys, max_key
from ledgerlake.operators.scd import (
    Replay, last_change_time, latest_per_key, replay_scd2, scd1_from_history,
)
from ledgerlake.schemas import CLIENT_ATTRS, TERMINAL_ATTRS
from ledgerlake.session import checkpoint
from ledgerlake.sources import tables


class Warehouse:
    """All warehouse tables derived from a feed and the stored histories."""

    def __init__(self, feed: DataFrame, terminal_versions: DataFrame, client_versions: DataFrame,
                 period: tuple[dt.date, dt.date] | None = None):
        self.feed = feed
        self.stored_terminals = terminal_versions
        self.stored_clients = client_versions
        self._period = period

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kw) -> "Warehouse":
        return cls(tables.read_card_feed(spark, data_dir),
                   tables.read_terminal_versions(spark, data_dir),
                   tables.read_client_versions(spark, data_dir), **kw)

    # ---- feed -------------------------------------------------------------------
    @cached_property
    def period(self) -> tuple[dt.date, dt.date]:
        return self._period or quality.feed_period(self.feed)

    @cached_property
    def flagged(self) -> DataFrame:
        return quality.flag_violations(self.feed, *self.period)

    @cached_property
    def accepted(self) -> DataFrame:
        return quality.accepted_rows(self.flagged)

    @cached_property
    def loaded(self) -> DataFrame:
        """Loaded transactions: accepted rows from the first file of each id (staged once)."""
        return checkpoint(quality.loaded_rows(self.feed, *self.period))

    @cached_property
    def files(self) -> DataFrame:
        """Every feed file, in load order, with its load time."""
        return self.feed.select("source_file").distinct().withColumn("load_ts", load_time("source_file"))

    # ---- dimensions -------------------------------------------------------------
    @cached_property
    def terminals(self) -> Replay:
        inc = latest_per_key(self.loaded, "terminal", TERMINAL_ATTRS, key_alias="terminal_id")
        first = max_key(self.stored_terminals, "terminal_key") + 1
        return replay_scd2(inc, "terminal_id", TERMINAL_ATTRS, "terminal_key", self.stored_terminals, first)

    @cached_property
    def clients(self) -> Replay:
        inc = latest_per_key(self.loaded, "client", CLIENT_ATTRS, key_alias="client_id")
        first = max_key(self.stored_clients, "client_key") + 1
        return replay_scd2(inc, "client_id", CLIENT_ATTRS, "client_key", self.stored_clients, first)

    @cached_property
    def accounts(self) -> Replay:
        """Accounts track contract end and the client version open after the file's client step."""
        inc = latest_per_key(self.loaded, "account_num", ["valid_to", "client"])
        client_state = self.clients.states.select(
            F.col("client_id").alias("client"), "source_file", "client_key")
        inc = inc.join(client_state, ["client", "source_file"], "left")
        return replay_scd2(inc, "account_num", ["valid_to", "client_key"], "account_key")

    @cached_property
    def card_directory(self) -> DataFrame:
        """Insert-only card number -> key map; a card gets its key in the first file holding it."""
        first = self.loaded.groupBy("card_num").agg(F.min("source_file").alias("first_file"))
        return checkpoint(assign_keys(first, ["first_file", "card_num"], "card_dir_key")
                          .select("card_dir_key", "card_num", "first_file"))

    @cached_property
    def cards(self) -> Replay:
        """Cards track the account version open after the file's account step."""
        inc = latest_per_key(self.loaded, "card_num", ["account_num"])
        acc_state = self.accounts.states.select("account_num", "source_file", "account_key")
        inc = inc.join(acc_state, ["account_num", "source_file"], "left")
        replay = replay_scd2(inc, "card_num", ["account_key"], "card_key")
        directory = self.card_directory.select("card_num", "card_dir_key")
        return Replay(versions=replay.versions.join(directory, "card_num", "left"), states=replay.states)

    # ---- histories in their published shape -------------------------------------
    @cached_property
    def terminal_history(self) -> DataFrame:
        return self.terminals.versions.select(
            "terminal_key", "terminal_id", *TERMINAL_ATTRS, "start_dt", "end_dt")

    @cached_property
    def client_history(self) -> DataFrame:
        return self.clients.versions.select("client_key", "client_id", *CLIENT_ATTRS, "start_dt", "end_dt")

    @cached_property
    def account_history(self) -> DataFrame:
        return self.accounts.versions.select(
            "account_key", "account_num", "valid_to", "client_key", "start_dt", "end_dt")

    @cached_property
    def card_history(self) -> DataFrame:
        return self.cards.versions.select(
            "card_key", "card_dir_key", "card_num", "account_key", "start_dt", "end_dt")

    # ---- current state (SCD1) ---------------------------------------------------
    def terminal_current(self) -> DataFrame:
        return scd1_from_history(self.terminal_history, "terminal_id", TERMINAL_ATTRS, "terminal_key")

    def client_current(self) -> DataFrame:
        return scd1_from_history(self.client_history, "client_id", CLIENT_ATTRS, "client_key")

    def account_current(self) -> DataFrame:
        """Contract end and natural client id of the open version; update_dt ignores
        versions caused only by a new version of the same client."""
        hist = self.account_history.join(
            self.client_history.select("client_key", "client_id"), "client_key", "left")
        opened = (hist.where(F.col("end_dt").isNull()).groupBy("account_num")
                  .agg(F.max(F.struct("start_dt", "account_key", "valid_to", "client_id")).alias("_s"))
                  .select("account_num", F.col("_s.valid_to").alias("valid_to"),
                          F.col("_s.client_id").alias("client_id")))
        times = last_change_time(hist, "account_num", "account_key", ["valid_to", "client_id"])
        return opened.join(times, "account_num").select(
            "account_num", "valid_to", "client_id", "create_dt", "update_dt")

    def card_current(self) -> DataFrame:
        hist = self.card_history.join(
            self.account_history.select("account_key", F.col("account_num")), "account_key", "left")
        opened = (hist.where(F.col("end_dt").isNull()).groupBy("card_num")
                  .agg(F.max(F.struct("start_dt", "card_key", "account_num")).alias("_s"))
                  .select("card_num", F.col("_s.account_num").alias("account_num")))
        times = last_change_time(hist, "card_num", "card_key", ["account_num"])
        return opened.join(times, "card_num").select("card_num", "account_num", "create_dt", "update_dt")

    # ---- facts --------------------------------------------------------------------
    @cached_property
    def fact_keyed(self) -> DataFrame:
        """Facts with the card and terminal version keys bound when each row was loaded."""
        card_state = self.cards.states.select("card_num", "source_file", "card_key")
        term_state = self.terminals.states.select(
            F.col("terminal_id").alias("terminal"), "source_file", "terminal_key")
        return checkpoint(self.loaded
                          .select("trans_id", "trans_date", "card_num", "terminal", "oper_type", "amt",
                                  "oper_result", "source_file")
                          .join(card_state, ["card_num", "source_file"], "left")
                          .join(term_state, ["terminal", "source_file"], "left"))

    def fact_transactions_keyed(self) -> DataFrame:
        return self.fact_keyed.select(
            "trans_id", "trans_date", "card_key", "oper_type", "amt", "oper_result", "terminal_key")

    def fact_transactions_natural(self) -> DataFrame:
        return self.loaded.select(
            "trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal")

    def loaded_up_to(self, day: dt.date) -> Warehouse:
        """This warehouse with only the facts of files whose names carry a date up to ``day``; versions stay bound."""
        facts = self.fact_keyed.where(file_day("source_file") <= F.lit(day))
        self.holders  # made before the copy, so that every copy shares them
        earlier = copy.copy(self)
        earlier.fact_keyed = facts
        return earlier

    def with_city(self, facts: DataFrame) -> DataFrame:
        """Attach to keyed facts the city of their bound terminal version."""
        return facts.join(self.terminal_history.select("terminal_key", "terminal_city"), "terminal_key", "left")

    @cached_property
    def holders(self) -> DataFrame:
        """Each card version with its bound account and client versions, joined once for all rules and reports."""
        cards = self.card_history.select("card_key", "card_dir_key", "account_key")
        accounts = self.account_history.select("account_key", "valid_to", "client_key")
        clients = self.client_history.select(
            "client_key", F.col("passport_num").alias("passport"), "phone", "passport_valid_to",
            fio().alias("fio"))
        return checkpoint(cards.join(accounts, "account_key", "left").join(clients, "client_key", "left"))

    def with_holder(self, facts: DataFrame) -> DataFrame:
        """Attach to keyed facts their bound card, account and client versions.

        Called on the rows that a rule has found, so that few rows are joined.
        """
        return facts.join(self.holders, "card_key", "left")

    def audit(self) -> DataFrame:
        """Per file and dimension: keys inserted and keys that got a new version."""
        parts = []
        for name, replay, key in (("terminals", self.terminals, "terminal_id"),
                                  ("clients", self.clients, "client_id"),
                                  ("accounts", self.accounts, "account_num"),
                                  ("cards", self.cards, "card_num")):
            parts.append(replay.states.groupBy("source_file").agg(
                F.count_if(F.col("change") == "update").alias("quality_update"),
                F.count_if(F.col("change") == "insert").alias("quality_insert"))
                .withColumn("dimension", F.lit(name)))
        counts = parts[0]
        for p in parts[1:]:
            counts = counts.unionByName(p)
        dims = F.array(*[F.lit(d) for d in ("terminals", "clients", "accounts", "cards")])
        grid = self.files.withColumn("dimension", F.explode(dims))
        return (grid.join(counts, ["source_file", "dimension"], "left")
                .select("source_file", "dimension",
                        F.coalesce("quality_update", F.lit(0)).cast("long").alias("quality_update"),
                        F.coalesce("quality_insert", F.lit(0)).cast("long").alias("quality_insert"),
                        F.col("load_ts").alias("dt_update")))
