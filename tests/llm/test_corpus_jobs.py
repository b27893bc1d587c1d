"""The corpus jobs over whole tables with odd rows, and the pipeline stage by stage."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from panel_analytics.llm import queries
from panel_analytics.llm.tokens import tokenizer_json

from .conftest import prose


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "odd")


def rows_of(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def digest(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def ids(tables):
    tokenizer = Tokenizer.from_str(tokenizer_json())
    return {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids for r in rows_of(tables, "documents")}


def test_token_files_hold_every_document(spark, tables, ids):
    expected, start = [], 0
    for doc in sorted(ids):
        expected.append((doc, start, len(ids[doc]) + 1, digest(ids[doc] + [2])))
        start += len(ids[doc]) + 1
    assert sorted(map(tuple, queries.token_file_digest(spark, tables).collect())) == expected


def test_packed_pieces_hold_every_id_once(spark, tables, ids):
    ends, sequences = Counter(), {}
    for piece in queries.packed_documents(spark, tables).collect():
        whole = ids[piece["doc_id"]] + [1]
        assert piece["doc_tokens"] == len(whole)
        assert piece["ids_crc32"] == digest(whole[piece["start"]:piece["start"] + piece["length"]])
        ends[piece["doc_id"]] += piece["length"]
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    assert ends == {doc: len(own) + 1 for doc, own in ids.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist()
        assert sum(n for _, n in pieces) <= 2048


def test_archived_pages(spark, tables):
    pages, first = rows_of(tables, "pages"), {}
    for page in sorted(pages, key=lambda p: p["page_id"]):
        first.setdefault(page["html"] or "", page["page_id"])
    expected = []
    for page in pages:
        data, origin = (page["html"] or "").encode(), first[page["html"] or ""]
        repeat = len(data) >= 100 and origin != page["page_id"]
        expected.append((page["page_id"], len(data), hashlib.sha256(data).hexdigest(),
                         "revisit" if repeat else "response", origin if repeat else None))
    found = map(tuple, queries.archived_pages(spark, tables).collect())
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("job", [queries.document_languages, queries.document_quality, queries.document_toxicity])
def test_every_document_is_scored(spark, tables, job):
    docs = {r["doc_id"]: r["text"] or "" for r in rows_of(tables, "documents")}
    found = {r["doc_id"]: r for r in job(spark, tables).collect()}
    folds, held = (3, 1) if job is queries.document_toxicity else (5, 0)
    assert found.keys() == docs.keys()
    for doc, row in found.items():
        assert 0 <= row["score"] <= 1 and row["held_out"] == (zlib.crc32(str(doc).encode()) % folds == held)
        if job is queries.document_languages:
            assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in docs[doc]))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    # Made-up texts: a tenth holds a rude word, a tenth is table remains, and some are copies.
    rows, labels = [], []
    for i in range(600):
        words, toxic, good = prose(i, 80).split(), i % 10 == 3, i % 10 != 7
        if toxic:
            words[4] = words[40] = "twerp"
        text = (" " if good else " | ").join(words)
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
        labels.append((i, int(good), int(toxic)))
    rows += [(1_000 + i, rows[0][1], None, "s0", None) for i in range(50)] + [(2_000, None, None, None, None), (2_001, "", "en", "s1", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


def test_each_stage_does_its_work(spark, corpus):
    folder, docs = corpus
    stages = dict(corpus_pipeline.STAGES)
    every = {r["doc_id"] for r in docs.collect()}
    clean = {r["doc_id"] for r in stages["toxicity"](spark, docs, folder).collect()}
    assert every - clean == {i for i in range(600) if i % 10 == 3}
    good = {r["doc_id"] for r in stages["quality"](spark, docs, folder).collect()}
    assert {i for i in every - good if i < 600} == {i for i in range(600) if i % 10 == 7}
    single = stages["near duplicates"](spark, docs, folder).collect()
    assert [r["doc_id"] for r in single if r["doc_id"] == 0 or 1_000 <= r["doc_id"] < 2_000] == [0]
    mixed = stages["source mix"](spark, docs, folder)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs.union(docs)).count() == 0  # whole, at most twice
    packed = stages["packing"](spark, mixed, folder).agg(F.sum("length"), F.sum(F.when(F.col("start") == 0, 1))).first()
    assert packed[1] == mixed.count() and packed[0] > 80 * packed[1]


def test_stages_accept_an_empty_table(spark, corpus):
    folder, docs = corpus
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs.limit(0), folder)
        assert found.count() == 0, name
        assert name == "packing" or found.columns == docs.columns
