"""Token files and packed sequences hold exactly what the tokenizer gives for each whole text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketlens.llm.packing import best_fit_decreasing, pack_documents
from basketlens.llm.token_files import read_token_files, token_checksums, write_token_files
from basketlens.llm.token_ids import encoder_for


def _ids(path, rows, end, special_as_text=False):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = special_as_text
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [end] for i, text in rows}


def test_token_files_round_trip(spark, odd_docs, odd_rows, tokenizers, tmp_path):
    vocabulary, path = os.path.join(tokenizers, "word_bpe_49k.json"), str(tmp_path / "ids")
    write_token_files(odd_docs, path, vocabulary, end_id=1)
    read, start = read_token_files(spark, path), 0
    rows = {r.doc_id: r for r in read.collect()}
    for doc_id, ids in _ids(vocabulary, odd_rows, 1).items():
        assert (rows[doc_id].start, rows[doc_id].n_tokens, rows[doc_id].tokens) == (start, len(ids), ids)
        start += len(ids)
    assert token_checksums(read).count() == len(odd_rows)
    assert "Exchange hashpartitioning" not in read._jdf.queryExecution().toString()


def test_token_files_hold_indexes(spark, odd_docs, tokenizers, tmp_path):
    write_token_files(odd_docs, str(tmp_path / "ids"), os.path.join(tokenizers, "word_bpe_49k.json"), end_id=1)
    orc, path = spark._jvm.org.apache.orc.OrcFile, spark._jvm.org.apache.hadoop.fs.Path
    files = list((tmp_path / "ids" / "tokens").glob("*.orc"))
    assert files
    for file in files:
        reader = orc.createReader(path(str(file)), orc.readerOptions(spark._jsc.hadoopConfiguration()))
        for stripe in reader.getStripes():
            streams = reader.rows().readStripeFooter(stripe).toString()
            assert "BLOOM_FILTER_UTF8" in streams and "ROW_INDEX" in streams


@pytest.mark.parametrize("special_as_text", [False, True])
def test_names_of_special_tokens(tokenizers, special_as_text):
    texts = ["a <|endoftext|> b", "<|endoftext|>", "a<|endoftext|>\n\n b  c", "plain text", "<|endoftext|> \u3000 wide"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(tokenizers, name)
        expected = _ids(path, enumerate(texts), 0, special_as_text)
        found = encoder_for(path, special_as_text).encode([t.encode() for t in texts])
        assert [ids.tolist() + [0] for ids in found] == list(expected.values())


def test_packed_pieces_rebuild_every_document(odd_docs, odd_rows, tokenizers):
    vocabulary = os.path.join(tokenizers, "byte_bpe_50k.json")
    expected, found, places = _ids(vocabulary, odd_rows, 2), {}, {}
    for r in pack_documents(odd_docs, vocabulary, end_id=2, capacity=64).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length == len(ids) and (r.piece == 0 or len(ids) == 64)
        found[r.doc_id] += ids
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == expected
    for pieces in places.values():
        ends = [0] + [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64


def test_best_fit_takes_the_tightest_open_sequence():
    draw = random.Random(1)
    lengths = np.array([draw.randrange(1, 101) for _ in range(500)])
    room, expected = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [(left, s) for s, left in enumerate(room) if left >= lengths[i]]
        if not fitting:
            room.append(100)
        left = min(fitting)[0] if fitting else 100
        expected[i] = 100 - left
        room[room.index(left)] -= lengths[i]
    sequences, offsets = best_fit_decreasing(lengths, 100)
    assert offsets.tolist() == [expected[i] for i in range(500)] and len(set(sequences.tolist())) == len(room)


def test_empty_tables(spark, no_docs, tokenizers, tmp_path):
    assert pack_documents(no_docs, os.path.join(tokenizers, "byte_bpe_50k.json"), 2).count() == 0
    write_token_files(no_docs, str(tmp_path / "none"), os.path.join(tokenizers, "word_bpe_49k.json"), 1)
    assert token_checksums(read_token_files(spark, str(tmp_path / "none"))).count() == 0
