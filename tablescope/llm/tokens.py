"""Token ids of whole texts, cut into pieces of bounded length."""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECES = "array<struct<piece int, start bigint, length bigint, ids binary>>"
#: Words whose ids a worker remembers, twice over (see `WordTokenizer`).
REMEMBERED_WORDS = 250_000
TEXTS_AT_ONCE = 1000

# Letters, then ASCII punctuation up to the end.
_PLAIN_WORD = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Ids of a byte-pair tokenizer that lower-cases, splits at white space and marks the last token of each word.

    Such a tokenizer treats each run between white space by itself, so every
    distinct run of a batch is looked up once and its ids are copied to all its
    places. Ids of words are remembered in two generations: when the young one
    is full it replaces the old one, and words still in use move back, so
    frequent words stay and memory is bounded.
    """

    def __init__(self, path: str, word_end: str = "</w>"):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[k for token, k in vocabulary.items() if token.endswith(word_end)]] = True
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}
        self._marks = functools.lru_cache(10_000)(lambda marks: self._encode(marks) if marks else b"")

    def _encode(self, run: str) -> bytes:
        return np.array(self._tokenizer.encode(run, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encode_words(self, words: list[str]) -> None:
        """Remember the ids of words of plain lower-case letters, each of which ends at its own last token."""
        for at in range(0, len(words), 1000):
            part = words[at : at + 1000]
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype="<u4")
            data, ends = ids.tobytes(), (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()
            self._young.update(zip(part, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))

    def _lookup(self, runs: list[str]) -> list[bytes]:
        """The ids of distinct runs."""
        if len(self._young) > REMEMBERED_WORDS:
            self._old, self._young = self._young, {}
        young, old = self._young, self._old
        found = list(map(young.get, runs))
        new = []
        for k in [k for k, ids in enumerate(found) if ids is None]:
            if ids := old.get(runs[k]):
                found[k] = young[runs[k]] = ids
            else:
                new.append((k, runs[k], _PLAIN_WORD.fullmatch(runs[k])))
        words = {m[1].lower() for _, _, m in new if m}
        self._encode_words([w for w in words if w not in young])
        for k, run, m in new:
            found[k] = young[run] = young[m[1].lower()] + self._marks(m[2]) if m else self._encode(run)
        return found

    def rest(self) -> None:
        """Give memory back while the worker waits for its next task."""
        self._young, self._old = {}, {}
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and where each text's ids start (null: no ids)."""
        runs = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        starts = np.asarray(runs.offsets)
        coded = runs.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
        ids = self._lookup(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        first = np.cumsum(lengths) - lengths
        places = np.asarray(coded.indices)
        ends = np.concatenate([[0], np.cumsum(lengths[places])])
        shift = np.repeat(first[places] - ends[:-1], lengths[places])
        return np.frombuffer(b"".join(ids), dtype="<u4")[shift + np.arange(ends[-1])], ends[starts - starts[0]]


@functools.cache
def _worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer, with what it remembers, for all tasks of a Python worker."""
    return WordTokenizer(path)


def cut(ids: np.ndarray, longest: int) -> list[dict]:
    return [
        {"piece": k, "start": at, "length": len(part), "ids": part.astype("<u4").tobytes()}
        for k, at in enumerate(range(0, len(ids), longest))
        for part in [ids[at : at + longest]]
    ]


def piece_batches(batches: Iterator[pa.Array], tokenizer_file: str, end_id: int, longest: int) -> Iterator[pa.Array]:
    """The pieces of all texts in order, some texts at a time: the ids of a whole batch would take more room than its texts."""
    tokenizer = _worker_tokenizer(tokenizer_file)
    last = np.array([end_id], dtype=np.uint32)
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))
    for texts in batches:
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            ids, starts = tokenizer.encode(texts.slice(at, TEXTS_AT_ONCE))
            yield pa.array([cut(np.concatenate([ids[a:b], last]), longest) for a, b in itertools.pairwise(starts)], kind)
    tokenizer.rest()


def pieces(text: str | Column, tokenizer_file: str, end_id: int, longest: int) -> Column:
    """An array column of the type `PIECES`: the text's ids and `end_id`, cut where they exceed `longest`.

    `ids` holds little-endian unsigned 32-bit numbers. A null or empty text is
    the end id alone.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return piece_batches(batches, tokenizer_file, end_id, longest)

    # Unfolding the pieces would otherwise make Spark tokenize twice, first to drop texts without any.
    return F.arrow_udf(run, PIECES).asNondeterministic()(text)


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, longest: int = 4096, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of each document: `key`, piece, start (ids of the document before it), length, ids."""
    found = docs.select(F.col(key), pieces(text, tokenizer_file, end_id, longest).alias("_pieces"))
    return found.select(key, F.inline("_pieces"))
