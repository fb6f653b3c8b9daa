"""Which documents are good enough to train on: fixed rules first, then likeness to trusted text.

Two multinomials over hashed runs of bytes are estimated: one from documents
that people have marked as good, one from the whole corpus. A document's score
is the mean logarithm of their ratio over its runs, so long and short documents
compare. The least score comes from trusted documents that were not counted,
and every document is judged by it alike; nothing is drawn at random.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.key_joins import rows_with, with_mark
from tablescope.llm.vectors import summed
from tablescope.llm.words import AS_WRITTEN, SPACES, byte_slices, located_words, mix, slice_sums, text_bytes
from tablescope.session import Scratch

BUCKETS = 1 << 16
RUN_BYTES = 4
REPEATED_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Texts are read together up to this size; longer ones alone.
BYTES_AT_ONCE = 1 << 22
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def byte_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run of `RUN_BYTES` bytes in each text, and where each text's runs start."""
    data, at = text_bytes(texts)
    data, at = data[at[0] : at[-1]].astype(np.uint64), at - at[0]
    if len(data) < RUN_BYTES:
        return np.empty(0, np.int64), np.zeros(len(at), dtype=np.int64)
    code = np.zeros(len(data) - RUN_BYTES + 1, dtype=np.uint64)
    for k in range(RUN_BYTES):
        code = (code << np.uint64(8)) | data[k : k + len(code)]
    counts = np.maximum(0, np.diff(at) - RUN_BYTES + 1)
    starts = np.concatenate([[0], np.cumsum(counts)])
    within = np.repeat(at[:-1] - starts[:-1], counts) + np.arange(starts[-1])
    return (mix(code[within]) % np.uint64(BUCKETS)).astype(np.int64), starts


def run_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How often the runs of each bucket occur in all texts together."""

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in byte_slices(batch.column(0), BYTES_AT_ONCE):
            total += np.bincount(byte_runs(batch.column(0)[part])[0], minlength=BUCKETS)

    return summed(docs.select(text), BUCKETS, add)


def _trusted_counts(docs: DataFrame, ids: DataFrame, key: str, text: str) -> np.ndarray:
    """`run_counts` of the documents listed in `ids`, counted where they are read.

    A mark picks them and a few others; those are found by key alone, and their counts are taken off again.
    """
    marked = with_mark(docs, key, ids).where("_marked")
    others = marked.select(key).join(ids, F.col(key) == F.col("_trusted"), "left_anti").distinct()
    others = Scratch(docs.sparkSession, "others").keep(others, "keys")
    return run_counts(marked, text) - run_counts(rows_with(docs, key, others), text)


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of its share in trusted text over its share in the corpus.

    Both are smoothed, the trusted counts towards the corpus, so without any trusted text all are zero.
    """
    share = (corpus + 1) / (corpus.sum() + BUCKETS)
    return np.log((trusted + BUCKETS / 4 * share) / (trusted.sum() + BUCKETS / 4) / share)


def repeated_words(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of `REPEATED_WINDOW` words that it has twice or more."""
    counts = np.maximum(0, np.diff(starts) - REPEATED_WINDOW + 1)
    if not counts.any():
        return np.zeros(len(counts), dtype=np.int64)
    code = np.zeros(len(hashes) - REPEATED_WINDOW + 1, dtype=np.uint64)
    for k in range(REPEATED_WINDOW):
        code = mix(code + hashes[k : k + len(code)])
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(starts[:-1] - first[:-1], counts) + np.arange(first[-1])
    _, same, times = np.unique(mix(code[at] + mix(owner.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
    again = at[times[same] > 1]
    depth = np.bincount(again, minlength=len(hashes) + 1) - np.bincount(again + REPEATED_WINDOW, minlength=len(hashes) + 1)
    return slice_sums(np.cumsum(depth)[:-1] > 0, starts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    coded = lines.flatten().dictionary_encode()
    worded = np.asarray(pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]"), dtype=bool)
    owner, line = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(lines))), np.asarray(coded.indices)
    owner, line = owner[worded[line]], line[worded[line]]
    distinct = np.unique(owner * len(worded) + line) // max(1, len(worded))
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def describe(texts: pa.Array, ratios: np.ndarray) -> pa.StructArray:
    """The figures of `COUNTS` and the score of each text."""
    data, at = text_bytes(texts)
    data, at = data[at[0] : at[-1]], at - at[0]
    hashes, starts, _ = located_words(texts, SPACES, AS_WRITTEN)
    runs, run_starts = byte_runs(texts)
    figures = [
        np.diff(starts), slice_sums(~SPACES[data] & (data & 0xC0 != 0x80), at), slice_sums(_SYMBOL[data], at),
        repeated_lines(texts), repeated_words(hashes, starts),
    ]
    score = slice_sums(ratios[runs], run_starts) / np.maximum(1, np.diff(run_starts))
    return pa.StructArray.from_arrays([*(pa.array(x, pa.int64()) for x in figures), pa.array(score, pa.float64())], [*COUNTS, "score"])


def _described(text: str, ratios: np.ndarray) -> Column:
    kind = ", ".join(f"{c} bigint" for c in COUNTS) + ", score double"

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([describe(texts[part], ratios) for part in byte_slices(texts, BYTES_AT_ONCE)] or [describe(texts, ratios)])

    return F.arrow_udf(run, kind)(text)


def judged(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: `key`, `COUNTS`, `base_failed`, `score`, `least_score` and `kept`.

    `trusted` lists the keys of documents known to be good. A document fails
    the fixed rules with fewer than `LEAST_WORDS` words or more than
    `MOST_REPEATED_PERCENT` of its words in repeated windows. Of the others,
    those scoring `least_score` or more are kept; that lies as far below the
    lowest hundredth of held-out trusted documents as these lie below the
    middle one. Without such documents only the fixed rules count. Null texts
    have no words.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    ids = scratch.keep(trusted.select(F.col(key).alias("_trusted")).where("_trusted is not null").distinct(), "trusted")
    held_out = F.pmod(F.xxhash64("_trusted"), F.lit(5)) == 0
    ratios = log_ratios(_trusted_counts(docs, ids.where(~held_out), key, text), run_counts(docs, text)).astype(np.float32)
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    found = docs.select(key, _described(text, ratios).alias("_d")).select(key, "_d.*").withColumn("base_failed", base_failed)
    found = scratch.keep(found, "scores")
    good = found.where("not base_failed").join(ids.where(held_out), F.col(key) == F.col("_trusted"), "left_semi")
    low, middle = good.agg(F.percentile_approx("score", [0.01, 0.5], 10_000)).first()[0] or (float("-inf"), 0.0)
    least = F.lit(2 * low - middle)
    return found.select(key, *COUNTS, "base_failed", "score", least.alias("least_score"), (~F.col("base_failed") & (F.col("score") >= least)).alias("kept"))
