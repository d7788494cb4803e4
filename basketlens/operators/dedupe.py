"""Latest record per key, merges of new deliveries, and record history.

Customers are delivered again with changes and purchases arrive late,
re-sent or corrected.  The current record of a key is the one with the
greatest timestamp; rows equal in key and timestamp are copies, so ties are
harmless.  Taking the current record is written as ``max`` over a struct led
by the timestamp: an ordinary aggregate that Spark combines map-side, so a
key with very many records never has to sit in one task, and the result does
not depend on the order the records are read in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.sliced import running_aggregates


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``, all columns kept in their order.

    When ``order_col`` is itself a key, rows equal in all keys are copies
    and any one of them is kept.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    if order_col in keys:
        if not others:
            return df.select(*keys).distinct().select(*df.columns)
        packed = F.max(F.struct(*[F.col(c) for c in others])).alias("_latest")
        out = df.groupBy(*keys).agg(packed)
        return out.select(*[F.col(k) for k in keys], *[F.col(f"_latest.{c}").alias(c) for c in others]).select(
            *df.columns
        )
    packed = F.max(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in others])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(
        *[F.col(k) for k in keys],
        *[F.col(f"_latest.{c}").alias(c) for c in others],
        F.col("_latest._o").alias(order_col),
    ).select(*df.columns)


def merge_latest(target: DataFrame | None, updates: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Merge ``updates`` into ``target``: new keys are inserted, a key is replaced only by a newer row.

    Because the newest row wins and copies collapse, merging is associative,
    commutative and idempotent: merging the same delivery twice, or deliveries
    in any order, gives the same table.
    """
    if target is None:
        return latest_per_key(updates, keys, order_col)
    return latest_per_key(target.unionByName(updates.select(*target.columns)), keys, order_col)


def record_history(df: DataFrame, key: str, ts: str, most_in_task: int = 100_000) -> DataFrame:
    """Type-2 history: each distinct (key, ts) version with ``valid_from``, ``valid_to`` and ``is_current``.

    ``valid_to`` is the next greater timestamp of the same key, NULL for the
    current version: the smallest timestamp among the key's later versions,
    a running minimum that ``running_aggregates`` spreads over several tasks
    when one key has more than ``most_in_task`` records.  Copies of a version
    come next to each other there, so the same pass tells them from the first.
    """
    rest = [c for c in df.columns if c not in (key, ts)]
    with_next = running_aggregates(
        df,
        [key],
        [F.col(ts).desc()],
        {"valid_to": ("min", ts), "_undated": ("max", F.col(ts).isNull())},
        include_current=False,
        most_in_task=most_in_task,
    )
    copy = F.when(F.col(ts).isNull(), F.col("_undated")).otherwise(F.col("valid_to") == F.col(ts))
    with_next = with_next.where(~F.coalesce(copy, F.lit(False)))
    return with_next.select(
        F.col(key),
        F.col(ts).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[F.col(c) for c in rest],
    )
