"""Alerts for customer cards used in different stores within a short time."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from basketlens.sources.keyed_table import KeyedTable
from basketlens.streaming.purchases import RunningStream
from basketlens.streaming.sinks import BATCH_COL, start_into_table, with_batch_column

HOUSE_CARD = "1"
#: Cards share their state in so many groups, as each costs some milliseconds.  Running streams rely on the number.
_GROUPS = 1024
_SECOND = 1_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _card_use(within: int, wait: int) -> StatefulProcessor:
    """The state of cards, for receipts at most ``within`` microseconds apart that come up to ``wait`` late.

    The class is made here so that it travels to the workers as a whole.
    """

    class CardUse(StatefulProcessor):
        """Remembers the receipts of a group of cards for as long as an alert may need them."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self._handle = handle
            columns = "customer_id array<string>, receipt_id array<long>, at array<long>, store array<string>"
            self._recent = handle.getValueState("recent", columns)

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            recent, arrived = defaultdict(dict), defaultdict(dict)
            for card, receipt_id, at, store in zip(*(self._recent.get() or [()] * 4)):
                recent[card][receipt_id] = (at, store)
            for frame in rows:
                columns = [frame[c].tolist() for c in ["customer_id", "receipt_id", "at", "store"]]
                for card, receipt_id, at, store in zip(*columns):
                    arrived[card][receipt_id] = (at, store)
            alerts = []
            for card, receipts in arrived.items():
                alerts += self._use(card, recent[card], receipts)
            self._remember(recent, timerValues.getCurrentWatermarkInMs() * 1000 - within - wait)
            if alerts:
                yield pd.DataFrame(alerts, columns=["receipt_id", "customer_id", "store", "at", "stores"])

        def _use(self, card: str, known: dict, arrived: dict) -> list[tuple]:
            """The alerts that ``arrived`` receipts of a card bring; ``known`` becomes what later ones may need."""
            new = [at for receipt_id, (at, _) in arrived.items() if receipt_id not in known]
            if not new:
                return []
            used = sorted((at, receipt_id, store) for receipt_id, (at, store) in (known | arrived).items())
            times = [at for at, _, _ in used]
            # A receipt also changes the alerts of those up to an hour after it that came before it.
            alerts = []
            for place in range(bisect_left(times, min(new)), len(used)):
                at, receipt_id, store = used[place]
                if receipt_id in arrived or at <= max(new) + within:
                    hour = used[bisect_left(times, at - within) : bisect_right(times, at)]
                    if (stores := len({s for _, _, s in hour})) > 1:
                        alerts.append((receipt_id, card, store, at, stores))
            known.clear()
            for at, receipt_id, store in used[bisect_left(times, times[-1] - within - wait) :]:
                known[receipt_id] = (at, store)
            return alerts

        def _remember(self, recent: dict, forgotten: int) -> None:
            """Keep the receipts of the cards that were used after ``forgotten``."""
            kept, newest = ([], [], [], []), forgotten
            for card, receipts in recent.items():
                last = max(at for at, _ in receipts.values())
                if last > forgotten:
                    newest = max(newest, last)
                    for receipt_id, (at, store) in receipts.items():
                        for column, value in zip(kept, (card, receipt_id, at, store)):
                            column.append(value)
            self._recent.update(kept)
            for timer in self._handle.listTimers():
                self._handle.deleteTimer(timer[0] if isinstance(timer, tuple) else timer)
            self._handle.registerTimer((newest + within + wait) // 1000)

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            self._recent.clear()
            return iter([])

        def close(self) -> None:
            pass

    return CardUse()


@contextmanager
def _rocksdb_state(spark: SparkSession):
    """Timers need this state store; a query keeps the setting it was started with."""
    before = spark.conf.get(_STATE_PROVIDER)
    spark.conf.set(_STATE_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_STATE_PROVIDER, before)


def start_card_alerts(
    spark: SparkSession,
    receipts: DataFrame,
    folder: str,
    within_seconds: int = 3600,
    wait_seconds: int = 3600,
    processing_time: str | None = None,
) -> RunningStream:
    """Keep a table of alerts, one per receipt that follows another store's on the same card ``within_seconds``.

    ``receipts`` streams in order of ``sold_at``; rows up to ``wait_seconds`` behind the newest one are still counted.
    Older receipts are forgotten: with each new one of the card or, once it isn't used any more, of its group of cards,
    and by a timer when the whole group isn't.
    Every micro-batch writes its alerts, so they are there while the stream runs, and progress is kept under
    ``folder``, so a restart neither loses nor repeats one.
    """
    store = F.lower(F.trim("store_id"))
    used = receipts.where(F.col("customer_id").isNotNull() & store.isNotNull() & (F.col("customer_id") != HOUSE_CARD))
    # Local times as they are, whatever the session's time zone does.
    at = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, sold_at)").alias("at")
    events = used.select("receipt_id", "customer_id", store.alias("store"), at).withColumn("sold", F.timestamp_micros("at"))
    schema = "receipt_id long, customer_id string, store string, at long, stores long"
    events = events.withColumn("cards", F.pmod(F.hash("customer_id"), F.lit(_GROUPS)))
    alerts = events.withWatermark("sold", f"{wait_seconds} seconds").groupBy("cards").transformWithStateInPandas(
        _card_use(within_seconds * _SECOND, wait_seconds * _SECOND), schema, "Update", "EventTime"
    )
    sold_at = F.expr(f"timestampadd(MICROSECOND, at, {_EPOCH})").alias("sold_at")
    alerts = alerts.select("receipt_id", "customer_id", "store", sold_at, "stores")
    table = KeyedTable(spark, os.path.join(folder, "table"), ["receipt_id"], BATCH_COL, with_batch_column(alerts.schema))
    with _rocksdb_state(spark):
        query = start_into_table(alerts, table, os.path.join(folder, "checkpoint"), processing_time=processing_time)
    return RunningStream(query, table)
