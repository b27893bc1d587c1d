"""Token ids and packed pieces against encoding every text whole."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panel_analytics.llm import packing, token_files
from panel_analytics.llm.tokens import TextEncoder, tokenizer_json

ENCODER = TextEncoder(tokenizer_json(), max_pieces=50)
WHOLE = Tokenizer.from_str(tokenizer_json())


def ids_of(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab é1.,-'!_ \n\t\x1c\x85\xad　ßÀƀª×"), max_size=12), max_size=4))
def test_ids_equal_those_of_whole_texts(texts):
    assert [np.frombuffer(i, "<u4").tolist() for i in ENCODER.encode(texts)] == [ids_of(t) for t in texts]


def test_special_strings_are_encoded_as_the_tokenizer_does():
    text = "a <|endoftext|> b"
    assert np.frombuffer(next(ENCODER.encode([text])), "<u4").tolist() == ids_of(text)


def test_remembered_words_take_little_memory():
    encoder, words = TextEncoder(tokenizer_json()), 40_000
    letters = str.maketrans("0123456789", "abcdefghij")
    text = " ".join(str(n).translate(letters) for n in range(100_000, 100_000 + words))
    next(encoder.encode(["warm up"]))
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    for _ in encoder.encode([text]):
        pass
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 100 * words


def test_words_are_encoded_once_whatever_punctuation_follows(monkeypatch):
    encoder, given = TextEncoder(tokenizer_json()), []
    encode = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: given.extend(words.to_pylist()) or encode(words))
    text = "so house, house. house! house (house) été; été"
    assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == ids_of(text)
    assert sorted(given) == ["house", "été"]


def test_blocks_hold_ids_of_every_byte_length():
    ids = np.concatenate([np.repeat(np.arange(70_000), 1), np.zeros(5)]).astype("<u4")
    names, counts, back = token_files.unpack_block(token_files.pack_block([None, 7], [5, len(ids) - 5], ids))
    assert names == [None, 7] and counts.tolist() == [5, len(ids) - 5] and np.array_equal(back, ids)


def test_token_files_round_trip(spark, docs, empty, scratch):
    rows = docs.union(docs.limit(3))
    back = token_files.read_token_files(spark, token_files.write_token_files(rows, scratch, end_id=2)).collect()
    expected = sorted((r["doc_id"], ids_of(r["text"]) + [2]) for r in rows.collect())
    back.sort(key=lambda r: r["start"])
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in back] == expected
    assert [r["start"] for r in back] == np.cumsum([0] + [len(i) for _, i in expected])[:-1].tolist()
    none = token_files.write_token_files(empty, scratch + "-none", end_id=2)
    assert token_files.read_token_files(spark, none).count() == 0


@pytest.mark.parametrize("window", [64, 2048])
def test_pieces_cover_every_document_once(docs, empty, window):
    pieces = packing.pack_documents(docs, end_id=1, window=window).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for row in docs.collect():
        own = sorted(by_doc[row["doc_id"]], key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == ids_of(row["text"]) + [1]
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == window or at.bit_count() == 1
    assert packing.pack_documents(empty, end_id=1).count() == 0


def test_windows_hold_lexical_neighbours():
    topics = [np.repeat(np.arange(t * 100, t * 100 + 10), 3) for t in (0, 1, 2, 0, 1, 2)]
    assert packing.packing_order([t.astype("<u4") for t in topics], 0, 60) == [0, 3, 1, 4, 2, 5]


def test_windows_hold_relatives_from_the_whole_table(spark):
    # Made-up texts: each shares its rare words with one that lies 2,000 rows away.
    words = [f"{a}{b}" for a in ("zebra", "quartz", "violin", "harbor", "magnet") for b in range(400)]
    rows = [(i, f"the house was open and {words[i % 2_000]} {words[i % 2_000]} came") for i in range(4_000)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1), end_id=1, window=64)
    sequences = {}
    for piece in pieces.collect():
        sequences.setdefault(piece["doc_id"], set()).add(piece["sequence_id"])
    assert len(sequences) == 4_000
    assert sum(bool(sequences[i] & sequences[i + 2_000]) for i in range(2_000)) > 1_000
