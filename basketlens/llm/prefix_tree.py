"""The tree of all beginnings that conversations share, to see what training on each beginning once would save.

Every distinct sequence of first turns is a node, named by a digest over its turns.  Conversations stream through their
tasks in order of their turns, and sums over subtrees come from contracting the tree, so neither a long conversation
nor a beginning that all conversations share has to fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tree_totals import subtree_totals
from basketlens.session import new_output_dir
from basketlens.sources.tables import write_table

_ROOT = bytes(16)


def _beginning(before: bytes, role: bytes, text: bytes) -> bytes:
    return hashlib.blake2b(before + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest()


def conversation_steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every beginning of every conversation, that without turns included.

    Returns ``conv_id``, ``node``, ``parent``, ``depth``, ``n_bytes`` of the last turn's text, and ``ends``, whether
    the conversation has no further turn.
    """
    names = ["conv_id", "node", "parent", "depth", "n_bytes", "ends"]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the latest step, held back until it is known whether another one follows
        for batch in batches:
            steps = []
            for conv_id, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if last:
                    steps.append((*last, not is_turn))
                if is_turn:
                    last = (conv_id, _beginning(last[1], role, text), last[1], last[3] + 1, len(text))
                else:
                    last = (conv_id, _ROOT, None, 0, 0)
            if steps:
                yield _step_batch(steps)
        if last:
            yield _step_batch([(*last, True)])

    def _step_batch(steps: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*steps), types)], names)

    content = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = turns.where("conv_id is not null").select("conv_id", F.lit(True).alias("is_turn"), "turn", *content)
    # A row without a turn opens each conversation.
    ids = turns.select("conv_id").union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    opened = turns.unionByName(ids.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    ordered = opened.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    rows = ordered.select("conv_id", "is_turn", F.col("role").cast("binary"), F.col("text").cast("binary"))
    return rows.mapInArrow(follow, "conv_id long, node binary, parent binary, depth long, n_bytes long, ends boolean")


def _end_digests(steps: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` over the conversations that end there, which pass through one by one."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if own != node:
                    if node is not None:
                        done.append((node, ids.hexdigest()))
                    node, ids = own, hashlib.sha256(str(conv_id).encode())
                else:
                    ids.update(b",%d" % conv_id)
            if done:
                yield _digest_batch(done)
        if node is not None:
            yield _digest_batch([(node, ids.hexdigest())])

    def _digest_batch(done: list[tuple]) -> pa.RecordBatch:
        nodes, digests = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests)], ["node", "ends_sha256"])

    ordered = steps.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of the conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` names in ``conv_id`` also those
    without turns.  Returns

    * ``conv_id``, the smallest conversation that starts this way, ``depth``, the number of turns, and
      ``parent_conv_id``, the parent's ``conv_id`` (null for the root);
    * ``n_convs``, the conversations that start this way, and ``n_children``, the different turns that follow;
    * ``n_leaves``, the nodes without children in the subtree, and ``saved_tokens``, summed over the subtree, the
      UTF-8 bytes of each node's last text times the conversations beyond the first that start with it;
    * ``ends_sha256`` over the decimal ids of the conversations that end here, ascending, with commas between.

    Turns are taken by ``turn``, null first, then by role and text.  A null role or text is empty, repeated rows are
    turns of their own, and rows without a ``conv_id`` are left out.  Without conversations there are no rows.
    """
    spark = turns.sparkSession
    steps = write_table(conversation_steps(turns, conversations), new_output_dir(spark, "conversation-steps"))
    nodes = steps.groupBy("node", "parent", "depth", "n_bytes").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    nodes = write_table(nodes, new_output_dir(spark, "conversation-nodes"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count(F.when(F.col("n_convs") == 1, 1)).alias("n_single")
    )
    known = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    # Below a beginning of one conversation is only the rest of it: one leaf and nothing saved.
    shared = known.where("n_convs > 1").select(
        "node",
        "parent",
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_single")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
    )
    totals = subtree_totals(shared, ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = known.join(totals, "node", "left").join(_end_digests(steps), "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
