"""Licence notices in whole texts: phrases and identifier tags, and what the tags' expressions allow."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notices that are always looked for: words that stand in a row, and the label they give.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Further notices.
MORE_PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "public domain": "public-domain",
    "redistribution and use in source and binary forms": "bsd",
}

# How much a licence restricts the use of a text, from 0 (not at all) to 1 (no use). Identifiers
# take the value of the longest name that starts them (gpl-3.0-only: gpl).
RESTRICTIONS = {
    "0bsd": 0.0, "agpl": 0.8, "apache": 0.1, "bsd": 0.1, "cc-by": 0.2, "cc-by-nc": 0.8, "cc-by-nd": 0.8,
    "cc-by-sa": 0.5, "cc0": 0.0, "gpl": 0.7, "isc": 0.1, "lgpl": 0.5, "mit": 0.1, "mpl": 0.4,
    "public-domain": 0.0, "reserved": 1.0, "unlicense": 0.0,
}
UNKNOWN = 0.9
# What is left of a licence's restrictions once an exception lifts some of them.
EXCEPTED = 0.5

_TAG = "spdx license identifier"
_TAG_TEXT = re.compile(rb"spdx-license-identifier[ \t]*:", re.IGNORECASE)
_TOKEN = re.compile(rb"[ \t]*([A-Za-z0-9.+:-]+|[()])")
_BINDING = {"or": 1, "and": 2, "with": 3}

# Bytes of words: letters in lower case, digits and everything beyond ASCII. Others part words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

_SCHEMA = pa.schema([
    ("n_words", pa.int64()), ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("base", pa.bool_())]))),
    ("expressions", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())])
_RESULT = ("n_words bigint, places array<struct<label: string, word: bigint, base: boolean>>, "
           "expressions array<string>, labels array<string>, score double")


def restriction(name: str) -> float:
    """How much the licence of a label or identifier restricts use; 0.9 for unknown ones."""
    found = max((known for known in RESTRICTIONS if name == known or name.startswith(known + "-")), key=len, default=None)
    return UNKNOWN if found is None else RESTRICTIONS[found]


def expression_tokens(text: bytes, start: int = 0) -> list[str]:
    """The longest well-formed licence expression that begins at ``start``, in lower case."""
    tokens: list[str] = []
    depth, whole, operand = 0, 0, True  # whole: tokens up to the last place where the expression may end
    while match := _TOKEN.match(text, start):
        token = match[1].decode().lower()
        if operand:
            if token == ")" or token in _BINDING:
                break
            depth, operand = (depth + 1, True) if token == "(" else (depth, False)
        elif token == ")" and depth:
            depth -= 1
        elif token in _BINDING:
            operand = True
        else:
            break
        tokens.append(token)
        start = match.end()
        if not operand:
            whole = len(tokens)
    return tokens[:whole]


def evaluate(tokens: Iterable[str]) -> float:
    """How much an expression restricts use, by two stacks (shunting yard).

    ``or`` leaves the choice, so the milder side counts; ``and`` binds to both, so the stricter
    one does; ``with`` names an exception. Brackets left open close at the end.
    """
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        if operator != "(":
            right, left = values.pop(), values.pop()
            values.append({"or": min(left, right), "and": max(left, right), "with": EXCEPTED * left}[operator])

    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif token in _BINDING:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[token]:
                apply()
            waiting.append(token)
        else:
            values.append(restriction(token))
    while waiting:
        apply()
    return values[0]


def _automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {_TAG: "", **MORE_PHRASES, **phrases}.items():
        found.add_word(f" {phrase} ", (len(phrase) + 2, label, phrase in phrases))
    found.make_automaton()
    return found


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    words = text.translate(_WORD_BYTES).split()
    line = b" %b " % b" ".join(words)
    # One character a byte: phrases are plain ASCII, and positions stay those of the bytes.
    hits = [(end + 1 - length, label, base) for end, (length, label, base) in automaton.iter(line.decode("latin-1"))]
    if not hits:
        return len(words), [], [], [], 0.0
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    at = np.searchsorted(spaces, [start for start, _, _ in hits]).tolist()
    places = [{"label": label, "word": word, "base": base} for word, (_, label, base) in zip(at, hits) if label]
    labels = {place["label"] for place in places}
    scores = [restriction(label) for label in labels]
    expressions = []
    if any(not label for _, label, _ in hits):
        for tag in _TAG_TEXT.finditer(text):
            tokens = expression_tokens(text, tag.end())
            if tokens:
                expressions.append(" ".join(tokens))
                scores.append(evaluate(tokens))
                named = [token for before, token in zip(["", *tokens], tokens) if before != "with"]
                labels.update(token for token in named if token not in _BINDING and token not in "()")
    return len(words), places, expressions, sorted(labels), max(scores, default=0.0)


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] | None = None) -> DataFrame:
    """Every document with the licence notices in its whole text.

    Adds n_words; places (label, word, base) of all phrases, ``base`` for those of ``phrases``;
    expressions, as their tags state them; labels, distinct and sorted; and score, how much the
    strictest notice restricts use (0: not at all, or no notice). Words are runs of letters, digits
    and characters beyond ASCII, so marks and line breaks within a phrase don't matter.

    NULL texts count as empty and have no notice. Repeated rows are scanned alike. Columns that bear
    a result's name are replaced; all others are kept. An empty table gives an empty result.
    """
    phrases = BASE_PHRASES if phrases is None else phrases
    names = set(_SCHEMA.names)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in names and c != text_col]
    rows = docs.select(*kept, F.col(text_col).cast("binary").alias("_text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(phrases)
        for batch in batches:
            found = [_scan(text or b"", automaton) for text in batch.column(batch.num_columns - 1).to_pylist()]
            columns = [pa.array(values, field.type) for values, field in zip(zip(*found) if found else [[]] * 5, _SCHEMA)]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + columns, schema=pa.schema([*batch.schema][:-1] + [*_SCHEMA]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(scan, ", ".join(filter(None, [fields, _RESULT])))
