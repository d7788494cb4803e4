"""Card alerts and offer conversions while receipts, sends and purchases come in batch by batch."""

from __future__ import annotations

import datetime as dt
import os
import random

from basketlens.streaming.cards import start_card_alerts
from basketlens.streaming.conversions import conversions, start_offer_uses
from basketlens.streaming.sinks import run_until_caught_up
from basketlens.streaming.sources import parquet_stream

RECEIPTS = "receipt_id long, customer_id string, store_id string, sold_at timestamp_ntz, items array<int>"


def _alerts(rows):
    seen = {(i, c, s.strip().lower(), at) for i, c, s, at, _ in rows if c and s and c != "1"}
    found = set()
    for i, card, store, at in seen:
        stores = {s for _, c, s, t in seen if c == card and at - dt.timedelta(hours=1) <= t <= at}
        if len(stores) > 1:
            found.add((i, card, store, at, len(stores)))
    return found


def test_card_alerts_grow_with_the_stream_and_survive_restarts(spark, tmp_path):
    # Receipts made up for the test: few cards and stores, so that many are used twice within the hour.
    draw, start = random.Random(8), dt.datetime(2021, 3, 28, 0, 30)
    rows = []
    for i in range(400):
        at = start + dt.timedelta(minutes=5 * i + draw.choice([0, 0, 5]))
        rows.append((i, draw.choice(["1", "2", "3", "04", None]), draw.choice(["store_1", "STORE_1", " store_2", "store_3", None]), at, None))
    rows += [(900, "7", "a", start, None), (901, "7", "b", start + dt.timedelta(hours=1), None), (902, "7", "b", start, [1])]
    rows.sort(key=lambda r: r[3])
    incoming, state = str(tmp_path / "in"), str(tmp_path / "state")
    for batch, stop in enumerate([150, 151, 403]):
        part = rows[[0, 150, 151][batch] : stop] + rows[stop - 1 : stop]  # the last one comes twice
        spark.createDataFrame(part, RECEIPTS).coalesce(1).write.parquet(os.path.join(incoming, f"batch-{batch}"))
        stream = parquet_stream(spark, incoming + "/*", spark.createDataFrame([], RECEIPTS).schema, max_files_per_trigger=1)
        running = start_card_alerts(spark, stream, state)
        run_until_caught_up(running.query)
        found = [tuple(r) for r in running.state().collect()]
        assert len(found) == len(set(found)) and set(found) == _alerts(rows[:stop]) and found


def test_state_of_many_cards_is_kept_in_few_entries_and_forgotten(spark, tmp_path):
    # Receipts made up for the test: each card is used once, but for two that visit two stores within the hour.
    start, hour = dt.datetime(2021, 3, 1), dt.timedelta(hours=1)
    rows = [(i, f"card {i}", "a", start + i * dt.timedelta(seconds=1), None) for i in range(3000)]
    rows += [(3000, "card 7", "b", start + hour, None), (3001, "card 8", "b", start + hour, None)]
    spark.createDataFrame(rows, RECEIPTS).coalesce(1).write.parquet(str(tmp_path / "in/0"))
    schema, state = spark.createDataFrame([], RECEIPTS).schema, str(tmp_path / "state")
    running = start_card_alerts(spark, parquet_stream(spark, str(tmp_path / "in/*"), schema), state)
    run_until_caught_up(running.query)
    assert {r.receipt_id for r in running.state().collect()} == {3000, 3001}
    assert 0 < max(o.numRowsTotal for p in running.query.recentProgress for o in p.stateOperators) < 3000
    later = [(4000, "card 9", "b", start + 24 * hour, None)]
    spark.createDataFrame(later, RECEIPTS).coalesce(1).write.parquet(str(tmp_path / "in/1"))
    running = start_card_alerts(spark, parquet_stream(spark, str(tmp_path / "in/*"), schema), state)
    run_until_caught_up(running.query)
    assert {r.receipt_id for r in running.state().collect()} == {3000, 3001}
    assert running.query.lastProgress.stateOperators[0].numRowsTotal < 10


def test_conversions_whichever_side_comes_first(spark, tmp_path):
    sends, purchases = str(tmp_path / "sends"), str(tmp_path / "purchases")
    send_schema = "offer_id string, offer_name string, cust_id string, begin_date string, end_date string"
    buy_schema = "transaction_id string, offer_id string, customer_id string, date string"
    steps = [
        ([("A", "a", "7", "2021-3-1", "2021-03-09")], [("t1", "B", "8", "2021-03-04"), ("t2", "A", "7", "2021-03-09")]),
        ([("B", "b", "8", "2021-03-02", "2021-03-05"), ("B", "b", None, "2021-03-02", "2021-03-05")], [("t3", "A", "7", "2021-03-01")]),
        ([("A", "a", "7", "2021-03-01", "2021-03-09")], [("t2", "A", "7", "2021-03-09"), ("t4", "A", "7", "2021-03-10"), ("t5", "A", "7", "junk")]),
    ]
    for number, (sent, bought) in enumerate(steps):
        spark.createDataFrame(sent, send_schema).coalesce(1).write.parquet(f"{sends}/{number}")
        spark.createDataFrame(bought, buy_schema).coalesce(1).write.parquet(f"{purchases}/{number}")
        streams = [
            parquet_stream(spark, f"{path}/*", spark.createDataFrame([], schema).schema)
            for path, schema in [(sends, send_schema), (purchases, buy_schema)]
        ]
        running = start_offer_uses(spark, *streams, str(tmp_path / "state"))
        run_until_caught_up(running.query)
    day = lambda d: dt.date(2021, 3, d)
    assert {tuple(r) for r in conversions(running.state()).collect()} == {
        ("A", "7", day(1), day(9), day(1), 0, 2), ("B", "8", day(2), day(5), day(4), 2, 1),
    }
