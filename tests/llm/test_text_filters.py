"""Template lines, benchmark copies and languages on small texts made up for the tests, and the whole pipeline."""

from __future__ import annotations

import math
import random
import time
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.llm import language_id
from basketlens.llm.benchmark_overlap import alignment_score, benchmark_overlap
from basketlens.llm.language_id import language_of, text_bits, train_language_model
from basketlens.llm.line_templates import drop_template_lines


def test_lines_of_a_recurring_template_go(spark, odd_docs, no_docs):
    names = ["Ann", "Bo", "Cy", "Di"]
    rows = [(i, f"Own line number{i} is {i * 7}x\nOrder {i} was sent to {names[i % 4]} on day {i}\nShort line") for i in range(12)]
    rows = [(i, f"{t}\nonly text{i} stands in this document as its very last line") for i, t in rows[:9]] + rows[9:]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in drop_template_lines(docs, min_documents=10).collect()}
    for doc_id, text in rows:
        lines = text.split("\n")
        assert found[doc_id].text == "\n".join(lines[3:]) and found[doc_id].n_dropped == 3
    assert drop_template_lines(odd_docs).where("n_dropped > 0").count() == 0
    assert drop_template_lines(no_docs).count() == 0


def test_lines_that_recur_word_for_word_go_whatever_their_length_and_digits(spark):
    # The phone number is made up for the test.
    rows = [(i, f"All rights reserved.\n\nown{i}\n  Tel. 030 1234 5678\n{'Rare line' if i < 9 else 'end'}") for i in range(12)]
    found = drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_documents=10).collect()
    assert {r.doc_id: (r.text, r.n_dropped) for r in found} == {
        i: (f"\nown{i}\n{'Rare line' if i < 9 else 'end'}", 2) for i in range(12)
    }


def test_long_documents_of_recurring_lines(spark):
    rows = [(i, "\n".join(f"line of day {n} recurs" if n % 3 else f"own{i}x{n}" for n in range(20_000))) for i in range(10)]
    found = drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_documents=10).collect()
    assert {r.doc_id: r.text for r in found} == {i: "\n".join(f"own{i}x{n}" for n in range(0, 20_000, 3)) for i in range(10)}


def test_verbatim_and_edited_items_are_found(spark, odd_docs, no_docs):
    draw = random.Random(2)
    words = [f"v{i}" for i in range(3000)]
    items = [(i, " ".join(draw.choices(words, k=40))) for i in range(20)] + [(20, None), (21, "too short"), (22, "")]
    docs = []
    for i in range(60):
        filler, item = draw.choices(words, k=300), items[i % 20][1].upper().split()
        if i % 3 == 1:
            item[10] = item[25] = "edited"
        if i % 3:
            filler[150:150] = item
        docs.append((i, " ".join(filler)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (10_000, 5):
        found = benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, items_at_once=at_once)
        scores = {(r.doc_id, r.item_id): r.score for r in found.collect()}
        assert scores == {(i, i % 20): 1 if i % 3 == 2 else 0.9 for i in range(60) if i % 3}
    assert benchmark_overlap(odd_docs, benchmark).count() == benchmark_overlap(no_docs, benchmark).count() == 0
    assert benchmark_overlap(odd_docs, benchmark.limit(0)).count() == 0


def test_edited_items_are_found_in_any_number_of_copies(spark):
    item = [f"w{i}" for i in range(38)]
    edited = " ".join([*item[:19], "edited", *item[20:]])
    docs = [(i, f"before {edited} after") for i in range(1000)] + [(i, " ".join(item)) for i in range(1000, 1003)]
    # A phrase of the item alone is no copy.
    docs += [(i, " ".join([*item[:8], *(f"own{i}x{k}" for k in range(40))])) for i in range(1003, 1010)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: r.score for r in found} == {i: 36 / 38 if i < 1000 else 1 for i in range(1003)}


def test_phrases_that_many_items_share_are_no_copies(spark):
    phrase = " ".join(f"shared{i}" for i in range(9))
    items = [(i, f"{phrase} {' '.join(f'item{i}word{k}' for k in range(12))}") for i in range(300)]
    docs = [(i, f"{phrase} own{i}") for i in range(300)] + [(300 + i, items[i][1]) for i in range(5)]
    schema = "{} long, text string"
    found = benchmark_overlap(spark.createDataFrame(docs, schema.format("doc_id")), spark.createDataFrame(items, schema.format("item_id")))
    assert {(r.doc_id, r.item_id): r.score for r in found.collect()} == {(300 + i, i): 1 for i in range(5)}


def test_alignment_counts_matches_less_changes():
    import numpy as np

    item = np.arange(10)
    assert alignment_score(np.array([50, *range(10), 60]), item) == 10
    assert alignment_score(np.array([0, 1, 2, 3, 99, 5, 6, 7, 8, 9]), item) == 8
    assert alignment_score(np.array([0, 1, 2, 3, 5, 6, 7, 8, 9]), item) == 8
    assert alignment_score(np.array([], int), item) == 0


def test_idle_language_tables_are_let_go(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_IDLE_SECONDS", 0.2)
    rows = [(1, "one text", "en"), (2, "ein Text", "de")]  # made up
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    bits = text_bits(model, [b"text"])
    assert language_id._trees
    deadline = time.monotonic() + 10
    while language_id._trees and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not language_id._trees
    assert (text_bits(model, [b"text"]) == bits).all()


def test_language_tables_grow_with_what_was_seen(spark):
    rows = [(1, "one text", "en"), (2, "ein Text", "de")]  # made up
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tracemalloc.start()
    try:
        text_bits(model, [b"text", "ünseen".encode()])
        assert tracemalloc.get_traced_memory()[1] < 1 << 20
    finally:
        tracemalloc.stop()


def test_languages_of_texts_not_learned_from(spark, small_tables, odd_docs, no_docs):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").where("text rlike '[a-z]{3}'")
    model = train_language_model(docs.where("doc_id % 2 = 0"))
    found = docs.where("doc_id % 2 = 1").select("lang", language_of(model, F.col("text")).alias("found"))
    assert found.where("lang != found.lang").count() <= 0.02 * found.count()
    odd = {r.doc_id: r.found for r in odd_docs.select("doc_id", language_of(model, F.col("text")).alias("found")).collect()}
    assert {i for i, f in odd.items() if f.lang == "und"} == {1, 2, 3, 8} and all(0 <= f.score <= 1 for f in odd.values())
    nothing = train_language_model(no_docs)
    assert odd_docs.select(language_of(nothing, F.col("text"))["lang"]).distinct().collect() == [("und",)]


def _bits(texts: list[bytes], text: bytes) -> float:
    """Code length by following the contexts of each byte from the longest one down."""
    seen: dict[bytes, Counter] = {}
    for own in texts:
        own = b"\n\n\n" + own
        for at in range(3, len(own)):
            for size in range(4):
                seen.setdefault(own[at - size : at], Counter())[own[at]] += 1
    bits, text = 0.0, b"\n\n\n" + text
    for at in range(3, len(text)):
        for size in (3, 2, 1, 0):
            after = seen.get(text[at - size : at])
            if after and text[at] in after:
                bits += math.log2((after.total() + len(after)) / after[text[at]])
                break
            bits += math.log2((after.total() + len(after)) / len(after)) if after else 0
        else:
            bits += 8
    return bits


def test_code_lengths_are_those_of_all_256_bytes(spark):
    draw = random.Random(9)
    alphabets = {"xx": "abc éàœ.7½", "yy": "abcдежя ,"}
    rows = [(i, "".join(draw.choices(alphabets[lang], k=40)), lang) for i in range(20) for lang in alphabets]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = ["", "abc é", "яея abc", "\x7f unseen ü", "½" * 9]
    found = text_bits(model, [t.encode() for t in asked])
    for column, lang in enumerate(model.languages):
        own = [text.encode() for _, text, of in rows if of == lang]
        assert found[:, column] == pytest.approx([_bits(own, t.encode()) for t in asked], abs=0.05)
    texts = spark.createDataFrame([("½ ²①",), ("½ a",), ("Я",), (None,)], "text string")
    assert [r[0] != "und" for r in texts.select(language_of(model, F.col("text"))["lang"]).collect()] == [False, True, True, False]


def test_one_exact_copy_stays_whatever_the_ids(spark, small_tables):
    rows = [(1, "one"), (1, "one"), (2, "one"), (None, "two"), (None, "two"), (None, "one"), (3, None), (4, ""), (5, "three"), (5, "four")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, keep_id string")
    kept = corpus_pipeline.keep_one_exact_copy(spark, docs, small_tables)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [("2", "one"), ("4", ""), ("5", "four"), ("5", "three"), ("None", "two")]


def test_pipeline_keeps_clean_documents_and_one_of_each_group(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").withColumn("keep_id", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_tables)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, small_tables).where("length > 1024").count() == 0
