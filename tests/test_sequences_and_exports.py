"""Purchase sequences against all sequences of small data, and exports against the tables they come from."""

from __future__ import annotations

import datetime as dt
import hmac
import random


from basketlens.operators import enrich, reports, sequences
from basketlens.operators.sequences import purchase_sequences
from basketlens.plans.exports import pseudonymised_export
from basketlens.plans.inputs import DEFAULT_AS_OF

RECEIPTS = "receipt_id long, customer_id string, sold_at timestamp_ntz, items array<struct<product_id:string,quantity:int>>"


def test_sequences_match_all_sequences_of_small_data(spark):
    draw, start = random.Random(2), dt.datetime(2021, 5, 1)
    rows = []
    for i in range(90):
        items = [(draw.choice(["a", "b", "c", "d", "e", None]), draw.choice([1, 1, 2, None, 0, -1])) for _ in range(draw.randrange(4))]
        rows.append((i, draw.choice([None, *map(str, range(14))]), start + dt.timedelta(hours=draw.randrange(40)), items or None))
    visits = {}
    for _, customer, at, items in rows:
        products = {p for p, n in items or () if p and (n is None or n > 0)}
        if customer and products:
            visits.setdefault(customer, {}).setdefault(at, set()).update(products)
    followed = {}
    for customer, own in visits.items():
        sequences = {()}
        for at in sorted(own):
            sequences |= {(*s, p) for s in sequences for p in own[at]}
        for s in sequences:
            followed[s] = followed.get(s, 0) + 1
    expected = {s: (n, n / followed[s[:-1]]) for s, n in followed.items() if len(s) > 1 and n >= 3}
    found = purchase_sequences(spark.createDataFrame(rows + rows[:20], RECEIPTS)).collect()
    assert expected and len(found) == len(expected)
    assert {tuple(r.products): (r.customers, r.next_share) for r in found} == expected
    assert purchase_sequences(spark.createDataFrame([], RECEIPTS)).count() == 0


def test_customers_with_very_many_sales_follow_the_same_sequences(spark):
    draw, start = random.Random(5), dt.datetime(2021, 5, 1)
    cards = [draw.choice(["shared", "busy", *map(str, range(60))]) if draw.random() < 0.7 else "shared" for _ in range(900)]
    rows = [
        (i, card, start + dt.timedelta(hours=draw.randrange(300)), [(draw.choice("abcdef"), 1), (draw.choice("abcdef"), 1)])
        for i, card in enumerate(cards)
    ]
    receipts = spark.createDataFrame(rows, RECEIPTS)
    found, expected = (
        {tuple(r.products): (r.customers, r.next_share) for r in purchase_sequences(receipts, 20, most_sales=most).collect()}
        for most in (50, 1_000_000)
    )
    assert max(map(len, expected)) > 2 and found == expected


def test_sales_are_not_shuffled_to_find_the_common_products(spark, monkeypatch):
    plans, cut = [], sequences.cut_lineage
    monkeypatch.setattr(sequences, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    start, before = dt.datetime(2021, 5, 1), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    rows = [(i, str(i % 5), start + dt.timedelta(hours=i), [("ab"[i // 5 % 2], 1), (str(i), 1)]) for i in range(20)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = purchase_sequences(spark.createDataFrame(rows, RECEIPTS)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {"".join(r.products) for r in found} == {"ab", "aa", "ba", "bb", "aba", "abb", "aab", "bab", "abab"}
    assert "SortMergeJoin" not in plans[0]


def test_export_hides_ids_and_keeps_the_reports(spark, small_tables, tmp_path):
    key, out = b"a key made up for the test", str(tmp_path / "out")
    bought = pseudonymised_export(spark, small_tables, key, out)
    read = lambda folder, name: spark.read.parquet(f"{folder}/{name}.parquet")
    name = lambda i: i if i is None else hmac.digest(key, i.encode(), "sha256").hex()
    expected = [(r.transaction_id, name(r.customer_id), r.sales) for r in read(small_tables, "purchases").collect()]
    found = [(r.transaction_id, r.customer_id, r.sales) for r in bought.collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert "cust_name" not in read(out, "shoppers").columns
    assert read(out, "shoppers").where("cust_dob not like '____-01-01'").count() == 0

    def weekly(folder):
        customers = enrich.enrich_customers(read(folder, "shoppers"), DEFAULT_AS_OF)
        weeks = read(small_tables, "week_list").selectExpr("int(number) as week_number")
        offers = enrich.expand_offer_weeks(read(folder, "offer_sends"), weeks)
        found = reports.customer_weekly_status(customers, offers, enrich.enrich_transactions(read(folder, "purchases")))
        return found.drop("sales_sum").collect()

    original = [tuple(name(v) if c == "customer_id" else v for c, v in r.asDict().items()) for r in weekly(small_tables)]
    assert sorted(map(str, original)) == sorted(str(tuple(r)) for r in weekly(out))
