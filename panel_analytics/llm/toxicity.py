"""Toxicity by nearest labelled examples under exact TF-IDF cosine.

The vocabulary holds the words and word beginnings (which catch inflected and compound forms)
whose presence differs between toxic and other examples by a chi-squared test, so similarity
rests on telling words and not on a text's topic. How many of them a text holds is a term too.
Examples lie in an inverted index cut into blocks. Each block keeps the highest weight of every
word in it, which bounds the cosine of all its examples; blocks are searched from the highest
bound down, until no bound beats the k-th best cosine. The neighbours vote with a weight that
grows as their distance falls, and every example counts for the rows it was sampled from, so
that scores follow the share of toxic documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.sampling import bounded_sample
from panel_analytics.llm.storage import persist

_WORDS = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (5, 6, 7)
_LEVELS = 12
_BLOCK = 64
_REMEMBERED = 50_000


def terms_of(word: str) -> tuple[str, ...]:
    """The word and its beginnings, the latter marked by a hyphen."""
    return (word, *(f"{word[:n]}-" for n in _BEGINNINGS if len(word) >= n))


class TellingTerms(dict):
    """Numbers of the vocabulary's terms in each word, worked out when the word is first met."""

    def __init__(self, words: dict[str, int]):
        super().__init__()
        self.words = words

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= 10 * _REMEMBERED:
            self.clear()
        self[word] = found = tuple(self.words[t] for t in terms_of(word) if t in self.words)
        return found


def vector_key(counts: dict[int, int], vocabulary: int) -> tuple[tuple[int, int], ...]:
    """Term counts in order, and a term for their sum in half powers of two."""
    if not counts:
        return ()
    level = min(int(2 * np.log2(sum(counts.values()))), _LEVELS - 1)
    return (*sorted(counts.items()), (vocabulary + level, 1))


@dataclass
class ExampleIndex:
    """Distinct example vectors, their class masses, and the block-max postings over them."""

    words: dict[str, int]
    idf: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray]]  # per word: examples in order, their weights
    block_max: np.ndarray  # words x blocks
    toxic: np.ndarray
    mass: np.ndarray
    ids: np.ndarray
    base: float  # share of toxic documents among those without any word of the vocabulary

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine to the unit vector given, and their cosines."""
        bounds = weights @ self.block_max[terms]
        best = np.zeros(0)
        found = np.zeros(0, dtype=np.int64)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(best) == k and bounds[block] < best[-1]):
                break
            first, cosines = block * _BLOCK, np.zeros(_BLOCK)
            for term, weight in zip(terms, weights):
                examples, values = self.postings[term]
                low, high = np.searchsorted(examples, (first, first + _BLOCK))
                cosines[examples[low:high] - first] += weight * values[low:high]
            hit = np.flatnonzero(cosines > 0)
            best = np.concatenate([best, cosines[hit]])
            found = np.concatenate([found, hit + first])
            order = np.lexsort((found, -best))[:k]
            best, found = best[order], found[order]
        return found, best

    def score(self, terms: tuple[tuple[int, int], ...], k: int) -> tuple[float, list[int]]:
        """The toxic share of the weighted votes, and the ids of the examples that voted."""
        at, counts = np.array(terms).T
        weights = (1 + np.log(counts)) * self.idf[at]
        found, cosines = self.nearest(at, weights / np.linalg.norm(weights), k)
        votes = 1 / (1.02 - np.minimum(cosines, 1))
        total = votes @ self.mass[found]
        return float(votes @ self.toxic[found] / total), self.ids[found].tolist()


def _term_counts(docs: DataFrame) -> DataFrame:
    """(id, toxic, weight, term, n) for every distinct term of each labelled text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                terms = Counter(_WORDS.findall((row["text"] or "").lower()))
                terms = Counter(t for w in terms.elements() for t in terms_of(w)) or {"": 1}
                yield pa.RecordBatch.from_arrays([
                    pa.array([row[name]] * len(terms), kind) for name, kind in
                    (("id", pa.int64()), ("toxic", pa.int32()), ("weight", pa.float64()))]
                    + [pa.array(terms), pa.array(terms.values(), pa.int64())],
                    names=["id", "toxic", "weight", "term", "n"])

    return docs.mapInArrow(count, "id bigint, toxic int, weight double, term string, n bigint")


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", examples_per_class: int = 4_000, max_words: int = 2_000,
                   min_chi_squared: float = 40.0) -> ExampleIndex:
    """Index about ``examples_per_class`` labelled documents of each class.

    Labels are 0 or 1; documents without one, or labelled NULL, teach nothing. Without examples
    every score is 0. Documents labelled more than once count once per label.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    marked = docs.select(F.col(id_col).alias("id")).join(marked, "id")
    # Stored, the sample's size is known, so Spark can send it to the texts instead of shuffling them.
    sample = persist(bounded_sample(marked, "toxic", "id", examples_per_class), "toxicity-sample")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).join(sample, "id")
    terms = persist(_term_counts(texts.select("id", "text", "toxic", F.col("sample_weight").alias("weight"))),
                    "toxicity-terms")
    size = terms.select("id", "toxic").distinct().agg(
        F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("n1")).first()
    n, n1 = float(size["n"]), float(size["n1"])
    with_term, toxic_with = F.count("*").cast("double"), F.sum("toxic").cast("double")
    gap = toxic_with * n - with_term * n1  # observed less expected, times n
    spread = with_term * (n - with_term) * n1 * (n - n1)
    chosen = (terms.where("term <> ''").groupBy("term")
              .agg(with_term.alias("df"), F.try_divide(gap * gap * n, spread).alias("chi"))
              .where((F.col("df") >= 3) & (F.col("chi") >= min_chi_squared))
              .orderBy(F.desc("chi"), "term").limit(max_words).select("term", "df").collect())
    words = {row["term"]: at for at, row in enumerate(chosen)}
    idf = np.log((n + 1) / (np.array([row["df"] for row in chosen], dtype=float) + 0.5))
    idf = np.concatenate([idf, np.full(_LEVELS, idf.max(initial=1.0))])
    in_words = F.col("term").isin(list(words))
    rows = terms.groupBy("id", "toxic", "weight").agg(F.sort_array(F.collect_list(
        F.when(in_words, F.struct("term", "n")))).alias("terms")).collect()
    return _index(rows, words, idf)


def _index(rows: list, words: dict[str, int], idf: np.ndarray) -> ExampleIndex:
    """Merge examples of equal vectors and lay out the rest, alike ones in the same block."""
    merged: dict[tuple, list] = {}
    base = [0.0, 0.0]
    for row in rows:
        key = vector_key({words[t["term"]]: t["n"] for t in row["terms"]}, len(words))
        held = merged.setdefault(key, [0.0, 0.0, row["id"]]) if key else base
        held[0] += row["weight"] * row["toxic"]
        held[1] += row["weight"]
        if row["terms"]:
            held[2] = min(held[2], row["id"])
    keys = sorted(merged, key=lambda key: (max(key, key=lambda t: (idf[t[0]], t)), key))
    lists: list[tuple[list, list]] = [([], []) for _ in idf]
    block_max = np.zeros((len(idf), -(-len(keys) // _BLOCK)))
    for example, key in enumerate(keys):
        at, counts = np.array(key).T
        weights = (1 + np.log(counts)) * idf[at]
        for term, weight in zip(at, weights / np.linalg.norm(weights)):
            lists[term][0].append(example)
            lists[term][1].append(weight)
            block_max[term, example // _BLOCK] = max(block_max[term, example // _BLOCK], weight)
    values = [merged[key] for key in keys]
    return ExampleIndex(words, idf, [(np.array(e, dtype=np.int64), np.array(w)) for e, w in lists], block_max,
                        np.array([v[0] for v in values]), np.array([v[1] for v in values]),
                        np.array([v[2] for v in values], dtype=np.int64), base[0] / base[1] if base[1] else 0.0)


def score_toxicity(docs: DataFrame, index: ExampleIndex, text_col: str = "text", neighbours: int = 10) -> DataFrame:
    """``docs`` with score (0 to 1) and evidence, the ids of the labelled examples that voted.

    Texts that are NULL, empty or without any telling word get the share of toxic documents
    among such examples, with no evidence. Equal cosines are ordered by the index. Input columns
    named score or evidence are replaced.
    """
    docs = docs.drop("score", "evidence")
    names = docs.schema.names
    position = names.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        telling, seen = TellingTerms(held.words), {}
        for batch in batches:
            scores, evidence = [], []
            for text in batch.column(position):
                words = _WORDS.findall((text.as_py() or "").lower())
                hits = Counter(term for found in map(telling.__getitem__, words) if found for term in found)
                key = vector_key(hits, len(held.words))
                if key not in seen:
                    if len(seen) >= _REMEMBERED:
                        seen.clear()
                    seen[key] = held.score(key, neighbours) if key else (held.base, [])
                scores.append(seen[key][0])
                evidence.append(seen[key][1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                names=[*names, "score", "evidence"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(score, ", ".join([*fields, "score double, evidence array<bigint>"]))
