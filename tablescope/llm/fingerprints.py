"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs. For every
sample, each word gets a value from gamma-distributed numbers that depend on
the word and the sample alone; the word with the least value is drawn, with the
weight rounded to a grid of the word's own. Two texts draw the same with the
probability of their generalised Jaccard similarity: the sum of the smaller
weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.words import by_slices, mix, word_hashes

SAMPLES = 64
TERMS_AT_ONCE = 1 << 15

_LEVELS = 1 << 16
_QUANTILES = (np.arange(_LEVELS) + 0.5) / _LEVELS


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the gamma distribution with shape 2 and scale 1."""
    x = np.linspace(0, 40, 400_001)
    return np.interp(_QUANTILES, 1 - np.exp(-x) * (1 + x), x)


_GAMMA = _gamma_quantiles().astype(np.float32)
_LOG_GAMMA = np.log(_gamma_quantiles()).astype(np.float32)


def _draw(terms: np.ndarray, log_weights: np.ndarray, starts: np.ndarray, places: np.ndarray, sample: int) -> np.ndarray:
    """What each text draws in one sample, as 16 bits; `starts` are the texts' first terms, none being empty."""
    random = terms * np.uint64(2 * sample + 1) + np.uint64(0x9E3779B97F4A7C15 * (sample + 1) % 2**64)
    random ^= random >> np.uint64(32)
    random *= np.uint64(0xD6E8FEB86659FD93)
    lanes = random.view(np.uint16).reshape(-1, 4)  # the lowest bits are the least random
    r = _GAMMA.take(lanes[:, 1], mode="wrap")
    value = _LOG_GAMMA.take(lanes[:, 2], mode="wrap")
    beta = lanes[:, 3] * np.float32(1 / _LEVELS)
    step = log_weights / r
    step += beta
    np.floor(step, out=step)
    beta -= step
    beta -= 1
    beta *= r
    value += beta
    value += 64
    order = value.view(np.int32).astype(np.int64)  # positive floats are ordered like their bits; then the place of each
    order <<= 31
    order |= places
    drawn = np.minimum.reduceat(order, starts) & 0x7FFFFFFF
    return (mix(terms[drawn] + step[drawn].astype(np.int64).astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def signatures(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """One row of `samples` 16-bit draws per text; zeros for texts without words."""
    words, at = word_hashes(texts)
    bags = [np.unique(words[a:b], return_counts=True) for a, b in zip(at[:-1], at[1:], strict=True)]
    sizes = np.array([len(terms) for terms, _ in bags], dtype=np.int64)
    out = np.zeros((len(texts), samples), dtype=">u2")
    filled = np.flatnonzero(sizes)
    groups = np.cumsum(sizes[filled]) // TERMS_AT_ONCE
    for rows in np.split(filled, np.flatnonzero(np.diff(groups)) + 1) if len(filled) else []:
        terms = mix(np.concatenate([bags[k][0] for k in rows]))
        log_weights = np.log(np.concatenate([bags[k][1] for k in rows])).astype(np.float32)
        starts, places = np.cumsum(sizes[rows]) - sizes[rows], np.arange(len(terms))
        for s in range(samples):
            out[rows, s] = _draw(terms, log_weights, starts, places, s)
    return out


def fingerprint(text: str | Column, samples: int = SAMPLES) -> Column:
    """A column of `4 * samples` hexadecimal digits; equal texts have equal fingerprints, null counts as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_slices(lambda part: pa.array([row.tobytes().hex() for row in signatures(part, samples)], pa.string()), texts)

    return F.arrow_udf(run, "string")(text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of equal draws of two fingerprints of the same length: an estimate of generalised Jaccard similarity."""

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_equal_share(x.as_py(), y.as_py()) for x, y in zip(a, b, strict=True)], pa.float64())

    return F.arrow_udf(run, "double")(a, b)


def _equal_share(a: str | None, b: str | None) -> float | None:
    if a is None or b is None:
        return None
    x, y = (np.frombuffer(bytes.fromhex(s), dtype=">u2") for s in (a, b))
    return float(np.mean(x == y))


def with_fingerprints(docs: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """`docs` with a fingerprint column for each text column that `columns` names (text column: fingerprint column)."""
    return docs.withColumns({into: fingerprint(text, samples) for text, into in columns.items()})
