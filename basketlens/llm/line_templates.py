"""Dropping lines that recur across documents, such as notices, form letters and log lines.

A line recurs if the same words stand in many documents, or if its template does.  For templates, lines are parsed like log messages with a tree of fixed depth: by their number of words, then by their first words.
Words with a digit are variable fields.  In each leaf of the tree, a word that many documents have at its place is
part of a template, and any other word there is one more variable field.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import new_output_dir
from basketlens.sources.tables import write_table

#: Stands for a variable field.
FIELD = "<*>"
_WORD_WITH_DIGIT = r"(?<!\S)(?=\S*\d)\S+"
_SPACES = " \t\v\f\r"


def _words(line: str) -> Column:
    return F.split(F.trim(line, F.lit(_SPACES)), r"\s+")


def _masked(words: Column) -> Column:
    return F.regexp_replace(F.array_join(words, " "), _WORD_WITH_DIGIT, FIELD)


def lines_of_full_leaves(docs: DataFrame, min_documents: int, depth: int) -> DataFrame:
    """Lines in leaves of at least ``min_documents`` lines that aren't blank.

    Returns ``doc_id``, ``leaf``, ``n`` (the number of words), ``masked``, and hashes of the line (``raw``) and of its
    words (``same``).  Most lines are alone in their leaf, and lines of the same words share one.  Leaves are counted
    by their hashes first, so only lines that may recur are masked and written.
    """
    lines = docs.where("doc_id is not null").select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(F.trim("line", F.lit(_SPACES)) != "").withColumn("words", _words("line"))
    leaf = F.xxhash64(F.size("words"), _masked(F.slice("words", 1, depth)))
    lines = lines.select("doc_id", "line", F.size("words").alias("n"), leaf.alias("leaf"))
    leaves = lines.groupBy("leaf").agg(F.count(F.lit(1)).alias("in_leaf"))
    spark = docs.sparkSession
    # A written table has a known size, by which Spark chooses to broadcast it or not.
    full = write_table(leaves.where(F.col("in_leaf") >= min_documents).select("leaf"), new_output_dir(spark, "line_leaves"))
    masked, same = _masked(_words("line")).alias("masked"), F.xxhash64(F.array_join(_words("line"), " ")).alias("same")
    shared = lines.join(full, "leaf").select("doc_id", "leaf", "n", masked, F.xxhash64("line").alias("raw"), same)
    return write_table(shared, new_output_dir(spark, "leaf_lines"))


def line_templates(lines: DataFrame, min_documents: int, min_constant: float) -> DataFrame:
    """``line``, the hash of a masked line, and its ``template``, for ``lines`` as from ``lines_of_full_leaves``.

    A share of ``min_constant`` of a template's words is constant.
    """
    variants = lines.select("doc_id", "leaf", "masked").distinct().groupBy("leaf", "masked").agg(F.count("doc_id").alias("documents"))
    fields = variants.select(
        F.xxhash64("masked").alias("line"), "leaf", "documents", F.posexplode(F.split("masked", " ")).alias("place", "word")
    )
    constant = fields.where(F.col("word") != FIELD).groupBy("leaf", "place", "word").agg(F.sum("documents").alias("n"))
    constant = constant.where(F.col("n") >= min_documents).select("leaf", "place", "word", F.lit(True).alias("constant"))
    parts = fields.join(constant, ["leaf", "place", "word"], "left")
    part = F.struct("place", F.when(F.col("constant"), F.col("word")).otherwise(FIELD).alias("word"))
    templates = parts.groupBy("line").agg(
        F.array_sort(F.collect_list(part)).alias("parts"), F.count("constant").alias("n_constant"), F.count("place").alias("n")
    )
    template = F.array_join(F.col("parts.word"), " ").alias("template")
    return templates.where(F.col("n_constant") >= min_constant * F.col("n")).select("line", template)


def _without_lines(texts: pa.Array, hashes: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines whose hash is among the dropped ones; null where nothing is dropped."""
    kept_texts, counts = [], []
    for text, own, gone in zip(texts, hashes, dropped):
        if not gone.is_valid:
            kept_texts.append(None)
            counts.append(0)
            continue
        stays = ~np.isin(own.values.to_numpy(), gone.values.to_numpy())
        kept_texts.append("\n".join(compress(text.as_py().split("\n"), stays)))
        counts.append(int((~stays).sum()))
    return pa.StructArray.from_arrays([pa.array(kept_texts, pa.string()), pa.array(counts)], ["text", "n_dropped"])


def _in_many_documents(lines: DataFrame, key: str, min_documents: int) -> DataFrame:
    """``doc_id`` and ``raw`` of the ``lines`` whose ``key`` stands in at least ``min_documents`` documents."""
    recurring = lines.select("doc_id", key).distinct().groupBy(key).count()
    recurring = recurring.where(F.col("count") >= min_documents).select(key)
    # Written, so that the join can split or broadcast a key that very many lines share.
    recurring = write_table(recurring, new_output_dir(lines.sparkSession, f"recurring_{key}"))
    return lines.join(recurring, key).select("doc_id", "raw")


def drop_template_lines(
    docs: DataFrame, min_documents: int = 10, depth: int = 3, min_words: int = 4, min_constant: float = 0.6
) -> DataFrame:
    """Remove every line whose words, or whose template, occur in at least ``min_documents`` documents.

    Lines are separated by line feeds.  Lines of fewer than ``min_words`` words have no template, as short sentences
    resemble each other by chance; they go if they recur word for word.  Blank lines part paragraphs and stay.  Returns ``doc_id``, ``text`` (the lines that stay, unchanged), ``n_lines`` and ``n_dropped`` for every
    row.  A null or empty text has one empty line.  Rows that repeat a ``doc_id`` count as one document; rows without
    an id never lose a line.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = lines_of_full_leaves(docs, min_documents, depth)
    long_lines = lines.where(F.col("n") >= min_words)
    templates = line_templates(long_lines, min_documents, min_constant).select("line", F.xxhash64("template").alias("template"))
    templates = write_table(templates, new_output_dir(docs.sparkSession, "line_templates"))
    long_lines = long_lines.select("doc_id", "raw", F.xxhash64("masked").alias("line")).join(templates, "line")
    recurring = _in_many_documents(lines, "same", min_documents).union(_in_many_documents(long_lines, "template", min_documents))
    dropped = recurring.groupBy("doc_id").agg(F.collect_set("raw").alias("dropped"))
    all_lines = F.split("text", "\n")
    hashes = F.transform(all_lines, lambda line: F.xxhash64(line))
    cut = F.col("dropped").isNotNull()
    without_lines = F.arrow_udf(_without_lines, "text string, n_dropped long")
    kept = without_lines(F.when(cut, F.col("text")), F.when(cut, hashes), F.col("dropped"))
    found = docs.join(dropped, "doc_id", "left").withColumn("kept", kept)
    return found.select(
        "doc_id",
        F.coalesce("kept.text", "text").alias("text"),
        F.size(all_lines).cast("long").alias("n_lines"),
        F.coalesce("kept.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
