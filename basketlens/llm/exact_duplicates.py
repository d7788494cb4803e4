"""Exact duplicates: equal texts, compared in full, whatever the size of a group of copies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import cut_lineage


def _sha256(content: Column) -> Column:
    return F.sha2(content.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, salts: int = 16, digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """Group equal texts; of each group the row with the largest ``doc_id`` stays.

    Every task first reduces its own rows to one per text.  These meet by digest, text and a salt, and the winners of
    all salts then meet by digest and text.  The text is part of every grouping key, so texts with equal digests
    never merge, and no task gets more rows of one text than there are tasks or salts before it.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.  A null text counts
    as empty.  A null ``doc_id`` stays only if no other row has its text; rows that repeat an id and a text share one
    result.
    """
    content = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", content.alias("content")).withColumn("digest", digest(F.col("content")))
    salted = rows.groupBy("digest", "content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")).agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = salted.groupBy("digest", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    verdicts = cut_lineage(groups.select("digest", "keep_id", "group_size"))
    clashes = verdicts.groupBy("digest").count().where("count > 1").select("digest")
    if clashes.isEmpty():
        judged = rows.join(verdicts, "digest")
    else:  # different texts with one digest: only these need their texts to find their group
        clear = rows.join(clashes, "digest", "left_anti").join(verdicts, "digest")
        judged = clear.unionByName(rows.join(clashes, "digest", "left_semi").join(groups, ["digest", "content"]))
    return judged.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        (F.col("digest") if digest is _sha256 else _sha256(F.col("content"))).alias("text_sha256"),
    )
