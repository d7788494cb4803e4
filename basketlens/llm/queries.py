"""The operators with production settings over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.benchmark_overlap import benchmark_overlap
from basketlens.llm.exact_duplicates import exact_duplicates
from basketlens.llm.language_id import LanguageModel, language_of, train_language_model
from basketlens.llm.line_templates import drop_template_lines
from basketlens.llm.main_text import extract_main_text
from basketlens.llm.near_duplicates import near_duplicate_groups
from basketlens.llm.packing import pack_documents
from basketlens.llm.repeated_passages import remove_repeated_passages
from basketlens.llm.repeated_strings import remove_repeated_strings
from basketlens.llm.token_files import read_token_files, token_checksums, write_token_files
from basketlens.llm.url_rules import judge_urls
from basketlens.llm.vector_codes import compress_vectors
from basketlens.session import new_output_dir
from basketlens.sources.tables import read_table, write_table

#: Hosts, path prefixes and decisions of the URL filter.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the equal document that stays and the number of equal ones."""
    return exact_duplicates(documents(spark, tables_dir))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return the place, length and checksum of each document."""
    path = new_output_dir(spark, "tokens")
    write_token_files(documents(spark, tables_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_checksums(read_token_files(spark, path))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return placed_pieces(documents(spark, tables_dir))


def placed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return the place, length and checksum of each piece."""
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024)
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def texts_without_template_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents, word for word or by their template."""
    return drop_template_lines(documents(spark, tables_dir))


def texts_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, those removed as part of earlier passages, and a digest of the rest."""
    texts = remove_repeated_passages(documents(spark, tables_dir), width=20)
    return texts.withColumn("kept_sha256", F.sha2(F.col("kept_text").cast("binary"), 256)).drop("kept_text")


def texts_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and spans removed from every document as part of strings that recur, and a digest of the rest."""
    found = remove_repeated_strings(documents(spark, tables_dir), width=400)
    cut = found.texts.select("text_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    return found.documents.join(cut, "text_key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("cut_sha256", "text_sha256").alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the one with the smallest id is kept."""
    groups = near_duplicate_groups(documents(spark, tables_dir), width=5, percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or edited."""
    return benchmark_overlap(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def _held_out(doc_id: str) -> Column:
    """A quarter of the documents is never learned from, to measure the language model on."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def trained_language_model(docs: DataFrame) -> LanguageModel:
    return train_language_model(docs.where(~_held_out("doc_id")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from training."""
    docs = documents(spark, tables_dir)
    found = language_of(trained_language_model(docs), F.col("text"))
    predicted = docs.select("doc_id", _held_out("doc_id").alias("held_out"), found.alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings with its label, and a digest of the codebooks."""
    found = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    codes = write_table(found.codes, new_output_dir(spark, "vector-codes"))
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(found.codebooks_sha256()).alias("codebooks_sha256")
    )
