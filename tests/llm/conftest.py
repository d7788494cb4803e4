from __future__ import annotations

import os

import pytest



@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null, empty, blank, short, repeated and very long texts; made up for the tests."""
    long_text = " ".join(f"word{i % 701} and item{i}" for i in range(20_000))
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "the same few words here again"),
        (6, "The same few words here again"), (7, "the same few words here again"), (8, "12 34 !?"),
        (9, long_text), (10, long_text + " end"), (11, "ligne une  été\n\nÉTÉ deux\r\n"), (12, "<|endoftext|> x"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd texts with columns named like those that operators add."""
    rows = [(i, text, "en", i, "x", b"y", True) for i, text in odd_rows]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, start long, bucket string, tokens binary, kept boolean"
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
