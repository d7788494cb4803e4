"""The tree of shared beginnings and sums over subtrees against plain Python."""

from __future__ import annotations

import hashlib
import random

from basketlens.llm.prefix_tree import prefix_tree
from basketlens.llm.tree_totals import subtree_totals


def _tree(turns, conv_ids):
    own = {c: [] for c in conv_ids}
    for conv_id, turn, role, text in turns:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in own.items()}
    members = {}
    for c, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(talk[:depth], []).append(c)
    rows = set()
    for start, convs in members.items():
        below = [s for s in members if s[: len(start)] == start]
        inner = {s[:-1] for s in members if s}
        ends = ",".join(map(str, sorted(c for c in convs if talks[c] == start)))
        rows.add(
            (
                min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs),
                sum(1 for s in members if s and s[:-1] == start), sum(1 for s in below if s not in inner),
                sum((len(members[s]) - 1) * len(s[-1][1].encode()) for s in below if s),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


def test_tree_of_conversations(spark):
    # Turns made up for the test: few different ones, so that conversations share beginnings.
    draw = random.Random(4)
    turns = [
        (c, k if k else None, draw.choice(["user", None]), draw.choice(["Hi", "Grüß dich", None]))
        for c in range(60) for k in range(draw.randrange(9))
    ]
    turns += [(100 + c, k, "user", f"turn {k}") for c in range(3) for k in range(40)] + [(7, 2, "user", "Hi")] * 2
    ids = [*range(60), 100, 101, 102, 200, 201]
    given = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    conversations = spark.createDataFrame([(i, "x") for i in [*ids, 7, None]], "conv_id long, node string")
    found = [tuple(r) for r in prefix_tree(given, conversations).collect()]
    assert len(found) == len(set(found)) and set(found) == _tree(turns, ids)
    assert prefix_tree(given.limit(0), conversations.limit(0)).count() == 0


def test_totals_of_a_long_path_a_star_and_a_random_tree(spark):
    draw = random.Random(6)
    parents = {0: None} | {i: i - 1 for i in range(1, 80)} | {i: 40 for i in range(80, 120)}
    parents |= {200: None} | {i: draw.randrange(200, i) for i in range(201, 300)} | {400: None}
    values = {node: draw.randrange(10) for node in parents}
    totals = dict(values)
    for node in sorted(parents, reverse=True):  # children have greater numbers
        if parents[node] is not None:
            totals[parents[node]] += totals[node]
    tree = spark.createDataFrame([(n, p, values[n]) for n, p in parents.items()], "node long, parent long, size long")
    found = [tuple(r) for r in subtree_totals(tree, ["size"]).collect()]
    assert len(found) == len(parents) and dict(found) == totals
