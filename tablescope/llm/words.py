"""Hashes of words and word runs for whole Arrow batches of texts.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. All functions work on a few
megabytes of text at a time, however long a single text is.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
TEXTS_AT_ONCE = 500

_BASE = np.uint64(0x9E3779B97F4A7C15)
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([not (c >= 0x80 or chr(c).isalnum()) for c in range(256)])
AS_WRITTEN = np.arange(256, dtype=np.uint64)
_LOWER = AS_WRITTEN.copy()
_LOWER[0x41:0x5B] += np.uint64(32)


def _powers(base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(BLOCK_BYTES, base, dtype=np.uint64)]))


_POWER = _powers(int(_BASE))
_INVERSE = _powers(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def by_slices(run: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """`run` over a few hundred texts at a time, which bounds what a worker needs besides the batch itself."""
    return pa.concat_arrays([run(texts.slice(at, TEXTS_AT_ONCE)) for at in range(0, max(1, len(texts)), TEXTS_AT_ONCE)])


def byte_slices(texts: pa.Array, at_once: int) -> Iterator[slice]:
    """Ranges of texts of up to `at_once` bytes together, or of one longer text."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + at_once, side="right")))
        yield slice(at, end)
        at = end


def slice_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the slices of `values` between neighbouring `starts`."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[starts[1:]] - sums[starts[:-1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each text starts (one more entry marks the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), starts


def _hash_block(block: np.ndarray, cuts: np.ndarray, gaps: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block, and where in it each word starts; `cuts` are text starts, which also end words."""
    word = ~gaps[block]
    before = np.empty_like(word)
    before[0] = False
    before[1:] = word[:-1]
    before[cuts] = False
    starts = np.flatnonzero(word & ~before)
    after = np.empty_like(word)
    after[-1] = False
    after[:-1] = word[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    total = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum((values[block] + np.uint64(1)) * _POWER[: len(block)], out=total[1:])
    return mix((total[ends] - total[starts]) * _INVERSE[starts]), starts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word of all texts in order, and where each text's words start (null: no words)."""
    return located_words(texts, SPACES)[:2]


def located_words(texts: pa.Array, gaps: np.ndarray, values: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As `word_hashes` with any bytes between words, and in which byte of `text_bytes` each word starts.

    With `AS_WRITTEN` for `values`, words that differ in letter case are different.
    """
    data, starts = text_bytes(texts)
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    at, end = int(starts[0]), int(starts[-1])
    while at < end:
        stop = min(at + BLOCK_BYTES, end)
        if stop < end:
            stop = _whole_words(data, starts, at, stop, gaps)
        if stop - at > BLOCK_BYTES:  # one word, or what lies between two
            hashes.append(_hash_long_word(data[at:stop], values))
            places.append(np.array([at]))
        else:
            cuts = starts[np.searchsorted(starts, at) : np.searchsorted(starts, stop)] - at
            found, where = _hash_block(data[at:stop], cuts, gaps, values)
            hashes.append(found)
            places.append(where + at)
        at = stop
    where = np.concatenate(places)
    return np.concatenate(hashes), np.searchsorted(where, starts), where


def _whole_words(data: np.ndarray, starts: np.ndarray, at: int, stop: int, gaps: np.ndarray) -> int:
    """The last place up to `stop` where no word is cut; behind the word at `at` if that alone is longer."""
    spaces = np.flatnonzero(gaps[data[at:stop]])
    text_start = int(starts[np.searchsorted(starts, stop, side="right") - 1])
    best = max(at + int(spaces[-1]) + 1 if len(spaces) else at, text_start)
    while best <= at:
        more = np.flatnonzero(gaps[data[stop : stop + BLOCK_BYTES]])
        text_end = int(starts[np.searchsorted(starts, at, side="right")])
        stop = stop + int(more[0]) if len(more) else stop + BLOCK_BYTES
        if len(more) or stop >= text_end:
            best = min(stop, text_end)
    return best


def _hash_long_word(word: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hash of one word of more than a block, block by block."""
    total, power = np.uint64(0), np.uint64(1)
    with np.errstate(over="ignore"):
        for at in range(0, len(word), BLOCK_BYTES):
            part = word[at : at + BLOCK_BYTES]
            total += power * np.sum((values[part] + np.uint64(1)) * _POWER[: len(part)])
            power *= _POWER[len(part)]
    return mix(np.array([total]))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of `width` words of one text; for fewer words, one hash of them all; for none, none."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        out = out * _BASE + words[i : i + len(out)]
    return mix(out + np.uint64(width))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, its distinct shingle hashes in ascending order."""
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        words, starts = word_hashes(texts.slice(first, TEXTS_AT_ONCE))
        for a, b in itertools.pairwise(starts):
            found = np.sort(shingle_hashes(words[a:b], width))
            yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
