"""Language identification, words first.

A word known from training scores with its log frequency in each language. An unseen word
falls back to the longest character n-grams of it that are known (five letters down to one),
scoring with their mean log frequency. A text takes the language with the highest mean.
Training and prediction split words by one rule: letters and the combining marks on them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panel_analytics.llm.sampling import bounded_sample
from panel_analytics.llm.storage import persist

UNKNOWN = "und"
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_LONGEST = 5
_WORDS_REMEMBERED = 200_000
_LETTERS_REMEMBERED = 20_000_000
# Distinct terms that a training task counts before it hands them on.
_TERMS_COUNTED = 500_000
# Words of a text are not independent evidence; no text counts for more than so many.
_EVIDENCE = 30


@dataclass
class LanguageModel:
    """Log frequencies per language; ``grams`` hold n-grams with ``^`` and ``$`` at word ends."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def _frequencies(counts: DataFrame, languages: list[str], largest: int) -> dict[str, np.ndarray]:
    """Smoothed log frequencies of the ``largest`` most frequent terms."""
    totals = dict(counts.groupBy("lang").agg(F.sum("n")).collect())
    kept = counts.groupBy("term").pivot("lang", languages).agg(F.sum("n")).fillna(0)
    kept = kept.withColumn("_all", sum(F.col(f"`{lang}`") for lang in languages))
    rows = kept.where("_all > 1").orderBy(F.desc("_all"), "term").limit(largest).collect()
    total = np.array([totals.get(lang, 0) for lang in languages], dtype=float)
    return {row[0]: np.log((np.array(row[1:-1], dtype=float) + 0.1) / (total + 0.1 * len(rows) + 1))
            for row in rows}


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case."""
    return _WORDS.findall((text or "").lower())


def grams_of(word: str, size: int) -> list[str]:
    """Every n-gram of ``size`` characters of a whole word, its ends marked."""
    framed = f"^{word}$"
    return [framed[i:i + size] for i in range(len(framed) - size + 1)]


def _counted(counts: Counter[tuple[str, str]]) -> pa.RecordBatch:
    """The counts as rows of (lang, term, n); ``counts`` is empty afterwards."""
    langs, terms = zip(*counts) if counts else ((), ())
    rows = pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(terms, pa.string()),
                                       pa.array(counts.values(), pa.int64())], names=["lang", "term", "n"])
    counts.clear()
    return rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, str]] = Counter()
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            counts.update((lang, word) for word in words_of(text))
            if len(counts) > _TERMS_COUNTED:
                yield _counted(counts)
    yield _counted(counts)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, str]] = Counter()
    for batch in batches:
        for lang, word, times in zip(*(column.to_pylist() for column in batch.columns)):
            for size in range(1, _LONGEST + 1):
                for gram in grams_of(word, size):
                    counts[lang, gram] += times
                    if len(counts) > _TERMS_COUNTED:
                        yield _counted(counts)
    yield _counted(counts)


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    docs_per_language: int = 2_000, max_terms: int = 60_000) -> LanguageModel:
    """Fit on about ``docs_per_language`` labelled documents of each language.

    The model holds at most ``max_terms`` words and as many n-grams. Rows without text or
    language teach nothing; without any labelled text every prediction is ``und``. Documents are
    picked where they are read, so no text is shuffled.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = bounded_sample(labelled, "lang", "id", docs_per_language).select("lang", "text")

    def summed(rows: DataFrame, count: Callable, name: str) -> DataFrame:
        found = rows.mapInArrow(count, "lang string, term string, n bigint")
        return persist(found.groupBy("lang", "term").agg(F.sum("n").alias("n")), name)

    words = summed(sample, _count_words, "language-words")
    languages = sorted(row[0] for row in words.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], {}, {})
    return LanguageModel(languages, _frequencies(words, languages, max_terms),
                         _frequencies(summed(words, _count_grams, "language-grams"), languages, max_terms))


class _Scores(dict):
    """Row of each word in a table of log frequencies, added when the word is first met."""

    def __init__(self, model: LanguageModel):
        super().__init__((word, at) for at, word in enumerate(model.words))
        self.model, self.known = model, len(model.words)
        self.grams = {gram: at for at, gram in enumerate(model.grams)}
        self.gram_table = np.array(list(model.grams.values()), dtype=np.float32)
        self.table = np.zeros((self.known + _WORDS_REMEMBERED, len(model.languages)), dtype=np.float32)
        if model.words:
            self.table[:self.known] = np.stack(list(model.words.values()))
        self.used, self.letters = self.known, 0

    def __missing__(self, word: str) -> int:
        if self.used == len(self.table):
            return -1
        for size in range(_LONGEST, 0, -1):
            found = [at for at in map(self.grams.get, grams_of(word, size)) if at is not None]
            if found:
                self.table[self.used] = self.gram_table.take(found, axis=0).sum(0) / len(found)
                break
        self[word] = self.used
        self.used += 1
        self.letters += len(word)
        return self.used - 1

    def forget(self) -> None:
        """Drop the unseen words met so far."""
        for word in [word for word, at in self.items() if at >= self.known]:
            del self[word]
        self.table[self.known:] = 0
        self.used, self.letters = self.known, 0

    def mean(self, words: list[str]) -> np.ndarray:
        """Mean log frequency of the words in each language."""
        total = np.zeros(len(self.model.languages))
        for at in range(0, len(words), _WORDS_REMEMBERED // 2):
            if self.used > self.known + _WORDS_REMEMBERED // 2 or self.letters > _LETTERS_REMEMBERED:
                self.forget()
            some = words[at:at + _WORDS_REMEMBERED // 2]
            total += self.table[np.fromiter(map(self.__getitem__, some), np.int64, len(some))].sum(0)
        return total / len(words)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The other columns with lang_pred and score (0 to 1, the posterior of that language among those learned).

    ``und`` with score 0 marks texts that are NULL or hold no letter. Ties go to the first
    language in code-point order. Input columns named lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    kept = docs.schema.names
    position = kept.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _Scores(shared.value)
        languages = shared.value.languages
        for batch in batches:
            names, values = [], []
            for text in batch.column(position):
                words = words_of(text.as_py()) if languages else []
                if not words:
                    names.append(UNKNOWN)
                    values.append(0.0)
                    continue
                mean = scores.mean(words)
                odds = np.exp((mean - mean.max()) * min(len(words), _EVIDENCE))
                names.append(languages[int(mean.argmax())])
                values.append(float(odds.max() / odds.sum()))
            yield pa.RecordBatch.from_arrays(
                [c for n, c in zip(kept, batch.columns) if n != text_col] + [pa.array(names, pa.string()), pa.array(values, pa.float64())],
                names=[n for n in kept if n != text_col] + ["lang_pred", "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text_col]
    return docs.mapInArrow(predict, ", ".join([*fields, "lang_pred string", "score double"]))
