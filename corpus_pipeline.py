"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import queries
from basketlens.llm.benchmark_overlap import benchmark_overlap
from basketlens.llm.exact_duplicates import exact_duplicates
from basketlens.llm.language_id import UNKNOWN, language_of
from basketlens.llm.near_duplicates import near_duplicate_groups
from basketlens.session import new_output_dir
from basketlens.sources.tables import read_table, write_table


def _rows_of(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose id is among ``ids``, or with ``left_anti`` those whose isn't."""
    ids = ids.select(F.col("doc_id").alias("chosen_id")).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("chosen_id")), how)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.  Ids don't matter."""
    model = queries.trained_language_model(docs)
    return docs.where(language_of(model, F.col("text"))["lang"] != UNKNOWN)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text: that with the largest id, or one without an id if none has any.

    A null text counts as empty.  Of rows that repeat an id and a text, one stays.
    """
    verdicts = exact_duplicates(docs)
    ids = verdicts.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    ids = write_table(ids, new_output_dir(spark, "exact-copies"))
    single = _rows_of(docs, ids.where("kept and n = 1 and doc_id is not null"))
    unclear = ids.where("kept and (n > 1 or doc_id is null)")
    if unclear.isEmpty():
        return single
    # An id alone doesn't tell these rows apart.
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    chosen = verdicts.where("kept").select(F.col("doc_id").alias("chosen_id"), "text_sha256")
    same = F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (digest == F.col("text_sha256"))
    return single.union(_rows_of(docs, unclear).join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Texts without words and documents without an id all stay; rows that repeat an id stay or go together.
    """
    groups = near_duplicate_groups(docs, width=5, percent=80)
    return _rows_of(docs, groups.where("doc_id <=> component_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.  Null texts hold none; rows that share an id go together."""
    return _rows_of(docs, benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in training sequences; every row is a document, and a null text an empty one."""
    return queries.placed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's table is written before the next one reads it."""
    folder, docs = new_output_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
