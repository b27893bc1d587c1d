"""Exact token ids of whole texts, remembering the ids of text pieces already seen."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Starts a piece with no space before it. Texts that hold this character are encoded whole.
_BARE = "\x1c"
# White space on which a text can't be cut, or characters that are white space to some and not to others.
_UNCUT = r"[\x1c-\x1f\t]|  |\n\n|\A[\s\v\x{85}\p{Z}]|[\s\v\x{85}\p{Z}]\z"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Punctuation behind a Latin letter always starts a pre-token, but for the apostrophe.
_MARKED = rf"([{_LATIN}])([!-&(-/:-@\[-`{{-~])"
# Byte-level vocabularies write a byte that is no visible Latin-1 character as one from U+0100 on.
_SPELLED = np.arange(256, dtype="<u2")
_HIDDEN = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or b > 173)]
_SPELLED[_HIDDEN] = 256 + np.arange(len(_HIDDEN))
_SPACE = chr(_SPELLED[32])
_SPELLED[10] = 10  # parts the words of a list
# Texts handled at a time, in bytes, so the pieces of a batch stay few.
_CHUNK_BYTES = 6_000_000
# Words given to the tokenizer at a time, since it takes over a kilobyte for each.
_WORDS = 16_384


def tokenizer_json(path: str | None = None) -> str:
    """Content of a byte-level BPE file, by default the 50k one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, equal to encoding each text whole.

    A byte-level BPE encodes each pre-token alone. A single space or newline between two other
    characters always starts one, and so does punctuation behind a Latin word. So the ids of a
    text are those of its pieces in turn, and each distinct piece needs the tokenizer once. Texts
    with longer runs of white space are encoded whole. Nothing is approximated.

    Memory is bounded: once more than ``max_pieces`` are known, those that no text has used since
    the last time are forgotten. Pieces and ids are Arrow arrays, a few dozen bytes each.
    """

    def __init__(self, json: str, max_pieces: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(json)
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._uncut = "|".join([_UNCUT, *map(re.escape, special)])
        self._max = max_pieces
        self._newline = self._encode(["\n"])[0]
        self._splits_words = (self._tokenizer.normalizer is None
                              and isinstance(self._tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel))
        self._words = Tokenizer(self._tokenizer.model)  # for lists of words in the vocabulary's own characters
        self._words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[[i for token, i in vocabulary.items() if token[0] == _SPACE]] = True
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self._used = np.zeros(0, bool)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_spaced(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece with a space before it, by one call on all of them, a line each."""
        text = " " + "\n ".join(pieces)
        found, = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4")
        ends = np.append(np.flatnonzero(ids == np.frombuffer(self._newline, "<u4")), len(ids))
        if len(ends) != len(pieces):  # a piece ends in other white space, which joins the newline
            return self._encode([" " + piece for piece in pieces])
        joined, starts = ids.tobytes(), np.append(0, ends[:-1] + 1)
        return [joined[s:e] for s, e in zip((4 * starts).tolist(), (4 * ends).tolist())]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of each Latin word with a space before it, which are single pre-tokens."""
        raw = np.frombuffer("\n".join(words.to_pylist()).encode(), np.uint8)
        spelled = _SPACE + _SPELLED[raw].tobytes().decode("utf-16-le").replace("\n", "\n" + _SPACE)
        found, = self._words.encode_batch_fast([spelled], add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4")
        ends = 4 * np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def _encode_others(self, pieces: list[str]) -> pa.Array:
        bare = [at for at, piece in enumerate(pieces) if piece[:1] in ("", "\n", _BARE)]
        ids = dict(zip(bare, self._encode([pieces[at].removeprefix(_BARE) if pieces[at] else " " for at in bare])))
        if len(bare) < len(pieces):
            spaced = [at for at in range(len(pieces)) if at not in ids]
            ids.update(zip(spaced, self._encode_spaced([pieces[at] for at in spaced])))
        return pa.array([ids[at] for at in range(len(pieces))], pa.large_binary())

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where the ids of every piece lie in ``_ids``, once new ones are encoded; each piece is given once."""
        if len(self._pieces) > self._max:
            self._pieces, self._ids = self._pieces.filter(pa.array(self._used)), self._ids.filter(pa.array(self._used))
            self._used = np.zeros(len(self._pieces), bool)
        places = pc.index_in(pieces, value_set=self._pieces).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        if len(new):
            is_word = np.zeros(len(new), bool)
            if self._splits_words:
                is_word = pc.match_substring_regex(pieces.take(pa.array(new)), rf"\A[{_LATIN}]+\z").to_numpy(zero_copy_only=False)
            words, others = pieces.take(pa.array(new[is_word])), pieces.take(pa.array(new[~is_word]))
            places[np.concatenate([new[is_word], new[~is_word]])] = len(self._pieces) + np.arange(len(new))
            found = [self._encode_words(words[at:at + _WORDS]) for at in range(0, len(words), _WORDS)]
            self._ids = pa.concat_arrays([self._ids, *found, self._encode_others(others.to_pylist())])
            self._pieces = pa.concat_arrays([self._pieces, words, others])
            self._used = np.append(self._used, np.zeros(len(new), bool))
        self._used[places] = True
        return places

    def _encode_some(self, texts: pa.Array) -> Iterator[bytes]:
        is_uncut = pc.match_substring_regex(texts, self._uncut)
        uncut = (self._encode([text])[0] for text in texts.filter(is_uncut).to_pylist())  # one at a time, to save memory
        bare, joint = pa.scalar(_BARE, pa.large_string()), pa.scalar("", pa.large_string())
        cut = pc.binary_join_element_wise(bare, texts.filter(pc.invert(is_uncut)), joint)
        cut = pc.replace_substring(cut, "\n", " \n")  # a newline opens the piece behind it
        if self._splits_words:
            cut = pc.replace_substring_regex(cut, _MARKED, rf"\1 {_BARE}\2")
        pieces = pc.split_pattern(cut, " ")
        found = pieces.values.dictionary_encode()
        places = self._places(found.dictionary)
        ids = self._ids.take(pa.array(places[found.indices.to_numpy()]))
        _, ends, joined = ids.buffers()
        at = np.frombuffer(ends, np.int64)[pieces.offsets.to_numpy()].tolist() if len(ids) else [0]
        spans = zip(at, at[1:])
        for whole in is_uncut.to_pylist():
            if whole:
                yield next(uncut)
            else:
                start, end = next(spans)
                yield joined[start:end].to_pybytes() if end > start else b""

    def encode(self, texts: pa.Array | Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; none for NULL and empty texts."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.large_string())
        chunk = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield from self._encode_some(texts[start:end].cast(pa.large_string()).fill_null(""))


_encoders: dict[int, TextEncoder] = {}


def encoder_for(json: str) -> TextEncoder:
    """The encoder of this worker process, kept between tasks."""
    pa.default_memory_pool().release_unused()  # what earlier tasks of this process left behind
    key = hash(json)
    if key not in _encoders:
        _encoders[key] = TextEncoder(json)
    return _encoders[key]
