"""Main text of web pages, from the container that most pages of a host agree on.

Every page names the container that looks most like its article, as a path of tags and classes in which numbers are
generalised.  Each page has one vote; the path with the most votes of its host is then read on all its pages.  That
settles pages whose article is shorter than what surrounds it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.page_text import best_container, parse_page, text_under
from basketlens.llm.urls import url_host
from basketlens.session import new_output_dir
from basketlens.sources.tables import write_table


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and ``article_path``, the container path with the most votes of the host's pages."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: Counter[tuple[str, str]] = Counter()
            for host, html in zip(batch.column(0), batch.column(1)):
                page = parse_page(html.as_py())
                if (best := best_container(page)) is not None:
                    votes[host.as_py(), page.paths[best]] += 1
            hosts, paths = zip(*votes) if votes else ((), ())
            columns = [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "article_path", "votes"])

    rows = pages.where("html is not null").select(url_host(F.col("url")).alias("host"), "html")
    votes = rows.mapInArrow(vote, "host string, article_path string, votes long")
    votes = votes.groupBy("host", "article_path").agg(F.sum("votes").alias("votes"))
    ranked = votes.withColumn(
        "rank", F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "article_path"))
    )
    return ranked.where("rank = 1").select("host", "article_path")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``article_path`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    The text has one line per block, with character references decoded and white space collapsed; headings and
    paragraphs stay, while menus, headers, footers, sidebars, notices, adverts, forms and comments go.  A page without
    its host's container is read from its own best one.  A null or empty page has an empty text.  Pages without a
    host vote together.  Rows may repeat.
    """
    spark = pages.sparkSession
    # Read from a written table, so that Spark knows its size and broadcasts it only if it is small.
    chosen = write_table(host_paths(pages), new_output_dir(spark, "article-paths"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, path in zip(batch.column(2), batch.column(3)):
                page = parse_page(html.as_py() or "")
                text = text_under(page, {i for i, p in enumerate(page.paths) if p == path.as_py()})
                if not text and (best := best_container(page)) is not None:
                    text = text_under(page, {best})
                texts.append(text)
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), batch.column(3)]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "article_path"])

    keyed = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host")).join(chosen, "host", "left")
    schema = "page_id long, url string, text string, article_path string"
    return keyed.select("page_id", "url", "html", "article_path").mapInArrow(extract, schema)
