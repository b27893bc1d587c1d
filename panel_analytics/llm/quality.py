"""Document quality by a factorisation machine.

A document's features are its distinct words, hashed; statistics of its structure (how many
words, lines, capitals, digits, marks of each kind, repeated words), each cut into steps; and
optional numeric metadata. The machine adds a weight per feature and a low-rank weight per
pair of features. With V the factors, the pairs' sum is half of (sum V x)^2 - sum (V x)^2, so
scoring takes time linear in the number of features.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.sampling import bounded_sample
from panel_analytics.llm.storage import persist

_WORD_SLOTS = 1 << 15
_STEPS = 32
_MARKS = b"|%&$#*!?.,;:-()<>{}[]=/\\\"'@_"
_WORDS_REMEMBERED = 300_000


def _share_step(share: np.ndarray) -> np.ndarray:
    return np.minimum(np.sqrt(share) * _STEPS, _STEPS - 1).astype(np.int64)


def _count_step(count: float) -> int:
    return min(int(2 * np.log2(1 + max(count, 0))), _STEPS - 1)


class FeatureReader(dict):
    """Turns texts into (feature numbers, values); remembers the slots of words met before."""

    def __missing__(self, word: str) -> int:
        slot = zlib.crc32(word.encode()) % _WORD_SLOTS
        if len(self) < _WORDS_REMEMBERED:
            self[word] = slot
        return slot

    def read(self, text: str | None, metadata: tuple = ()) -> tuple[np.ndarray, np.ndarray]:
        """Features of one document. NULL metadata has a step of its own."""
        raw = (text or "").encode()
        words = (text or "").lower().split()
        distinct = set(words)
        histogram = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        size, n = max(len(raw), 1), max(len(words), 1)
        twice = sum(map(str.__eq__, words, words[1:]))
        lines = raw.split(b"\n")
        shares = np.concatenate([
            histogram[list(_MARKS)] / size,
            [histogram[65:91].sum() / size, histogram[48:58].sum() / size, histogram[128:].sum() / size,
             len(distinct) / n, twice / n, len(set(lines)) / len(lines), min(1.0, len(raw) / n / 50)]])
        steps = [*_share_step(shares), _count_step(len(words)), _count_step(len(lines)),
                 *(_STEPS - 1 if value is None else _count_step(value) for value in metadata)]
        structure = _WORD_SLOTS + np.arange(len(steps)) * _STEPS + np.array(steps)
        slots = np.unique(np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct)))
        values = np.concatenate([np.full(len(slots), 1 / np.sqrt(len(slots) or 1)), np.full(len(steps), 0.5)])
        return np.concatenate([slots, structure]), values


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, features: np.ndarray, values: np.ndarray) -> float:
        scaled = self.factors[features] * values[:, None]
        pairs = 0.5 * ((scaled.sum(0) ** 2).sum() - (scaled ** 2).sum())
        return float(self.bias + self.weights[features] @ values + pairs)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, importance: np.ndarray, size: int,
        rank: int = 4, passes: int = 12, step: float = 0.1, seed: int = 5) -> FactorisationMachine:
    """Logistic loss, adaptive gradient steps over shuffled batches of 64 documents."""
    random = np.random.default_rng(seed)
    table = np.zeros((size, rank + 1))  # the weight, then the factors
    table[:, 1:] = random.normal(0, 0.02, (size, rank))
    seen = np.full((size, rank + 1), 1e-2)
    mean = np.clip((labels @ importance) / importance.sum(), 1e-3, 1 - 1e-3)
    bias, importance = float(np.log(mean / (1 - mean))), importance / importance.mean()
    for _ in range(passes):
        order = random.permutation(len(rows))
        for at in range(0, len(order), 64):
            batch = order[at:at + 64]
            features = np.concatenate([rows[i][0] for i in batch])
            values = np.concatenate([rows[i][1] for i in batch])
            starts = np.cumsum([0, *(len(rows[i][0]) for i in batch[:-1])])
            row = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            used, inverse = np.unique(features, return_inverse=True)
            scaled = table[features] * values[:, None]
            sums = np.add.reduceat(scaled, starts)
            squares = np.add.reduceat(scaled[:, 1:] ** 2, starts)
            margin = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(1)
            error = (1 / (1 + np.exp(-margin)) - labels[batch]) * importance[batch]
            slope = np.ones((len(features), rank + 1))
            slope[:, 1:] = sums[row, 1:] - scaled[:, 1:]
            slope *= (error[row] * values)[:, None]
            gradient = np.stack([np.bincount(inverse, slope[:, c], len(used)) for c in range(rank + 1)], axis=1)
            gradient = gradient / len(batch) + 1e-5 * table[used]
            seen[used] += gradient ** 2
            table[used] -= step * gradient / np.sqrt(seen[used])
            bias -= step * 0.1 * error.mean()
    return FactorisationMachine(bias, table[:, 0].copy(), table[:, 1:].copy())


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", metadata: tuple[str, ...] = (),
                  examples_per_class: int = 4_000) -> FactorisationMachine:
    """Fit on about ``examples_per_class`` labelled documents of each class, in one task.

    Labels are 0 or 1; documents without one, or labelled NULL, teach nothing. Without examples every
    score is 0.5.
    """
    marked = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    marked = docs.select(F.col(id_col).alias("_id")).join(marked, "_id")
    # Stored, the sample's size is known, so Spark can send it to the texts instead of shuffling them.
    sample = persist(bounded_sample(marked, "_label", "_id", examples_per_class), "quality-sample")
    numbers = F.array(*[F.col(m).cast("double") for m in metadata]).cast("array<double>")
    texts = docs.select(F.col(id_col).alias("_key"), F.col(text_col).alias("text"), numbers.alias("metadata"))
    texts = texts.join(sample, F.col("_key") == F.col("_id")).select(
        F.col("_id").cast("string").alias("id"), "text", "metadata", "_label", "sample_weight")
    size = _WORD_SLOTS + _STEPS * (len(_MARKS) + 9 + len(metadata))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader()
        for batch in batches:
            rows = [pickle.dumps((r["id"], *reader.read(r["text"], tuple(r["metadata"])), r["_label"], r["sample_weight"]))
                    for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["example"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((pickle.loads(v.as_py()) for batch in batches for v in batch.column(0)), key=lambda r: r[0])
        if rows:
            model = fit([r[1:3] for r in rows], np.array([r[3] for r in rows], dtype=float),
                        np.array([r[4] for r in rows]), size)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    examples = persist(texts.mapInArrow(read, "example binary"), "quality-examples")
    found = examples.repartition(1).mapInArrow(train, "model binary").collect()
    return pickle.loads(found[0][0]) if found else FactorisationMachine(0.0, np.zeros(size), np.zeros((size, 1)))


def score_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text",
                  metadata: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with score (0 to 1, higher where label 1 is likelier). Empty and NULL texts are scored by
    their structure. An input column named score is replaced."""
    docs = docs.drop("score")
    names = docs.schema.names
    position, extra = names.index(text_col), [names.index(m) for m in metadata]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, machine = FeatureReader(), shared.value
        for batch in batches:
            columns = [batch.column(i) for i in extra]
            margins = np.array([machine.margin(*reader.read(text.as_py(), tuple(c[row].as_py() for c in columns)))
                                for row, text in enumerate(batch.column(position))], dtype=float)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-margins)))], names=[*names, "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(score, ", ".join([*fields, "score double"]))
