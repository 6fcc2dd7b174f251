"""Loads that differ from the daily feed: two channels in one warehouse, and a feed without one of its files.

Both replay the loads set-based, as ``Warehouse`` does, and tell facts by the
start times of the versions bound to them, since key values differ between loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import FEED_COLUMNS
from ledgerlake.session import checkpoint

STARTS = ["card_start", "account_start", "client_start", "terminal_start"]


def with_version_starts(warehouse: Warehouse) -> DataFrame:
    """Keyed facts with ``STARTS``: when the card, account, client and terminal versions bound to them began."""
    def versions(history: DataFrame, key: str, start: str, *further: str) -> DataFrame:
        return history.select(key, *further, F.col("start_dt").alias(start))

    # The versions are joined with each other first, so the facts are moved once for all three.
    cards = (versions(warehouse.card_history, "card_key", "card_start", "account_key")
             .join(versions(warehouse.account_history, "account_key", "account_start", "client_key"), "account_key", "left")
             .join(versions(warehouse.client_history, "client_key", "client_start"), "client_key", "left"))
    return (warehouse.fact_keyed.join(cards, "card_key", "left")
            .join(versions(warehouse.terminal_history, "terminal_key", "terminal_start"), "terminal_key", "left"))


def facts_of_both_channels(feed: DataFrame, uploads: DataFrame, terminals: DataFrame, clients: DataFrame) -> DataFrame:
    """Load feed and upload files into one warehouse by the date in their names, a day's feed files first.

    The place of a file is written before its name, so the order of names is
    the order of loads; the facts come back with the plain name.  A load reads
    its feed several times, so the uploads are parsed once and stored before it.
    """
    day = F.regexp_extract("source_file", r"\d{8}", 0)

    def placed(rows: DataFrame, channel: str) -> DataFrame:
        return rows.select(*FEED_COLUMNS, F.concat(day, F.lit(channel), "source_file").alias("source_file"))

    both = placed(feed, " 1 ").unionByName(checkpoint(placed(uploads, " 2 ")))
    return with_version_starts(Warehouse(both, terminals, clients)).withColumn(
        "source_file", F.regexp_replace("source_file", r"^\d{8} \d ", ""))


def changed_by_withdrawal(warehouse: Warehouse, source_file: str) -> DataFrame:
    """Loaded transactions that change when a file is withdrawn as if it had never arrived.

    ``change`` is ``removed`` when no other file holds the transaction,
    ``replaced`` when another one now gives it, and ``rebound`` when only its
    versions began at other times.  The other columns tell how it is afterwards.
    """
    without = Warehouse(warehouse.feed.where(F.col("source_file") != source_file), warehouse.stored_terminals,
                        warehouse.stored_clients, warehouse.period)
    columns = ["source_file", *STARTS]
    before = with_version_starts(warehouse).select("trans_id", F.struct(*columns).alias("_before"))
    after = with_version_starts(without).select("trans_id", "amt", *columns)
    change = (F.when(F.col("source_file").isNull(), "removed")
              .when(F.col("source_file") != F.col("_before.source_file"), "replaced")
              .when(~F.struct(*columns).eqNullSafe(F.col("_before")), "rebound"))
    return (before.join(after, "trans_id", "left").withColumn("change", change).where(F.col("change").isNotNull())
            .select("trans_id", "change", "source_file", "amt", *STARTS))
