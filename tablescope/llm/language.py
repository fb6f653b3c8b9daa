"""Language identification with a small recurrent network over bytes.

Two gated recurrent networks read the lower-cased UTF-8 bytes of a text, one
forwards and one backwards, in windows of `WINDOW` bytes. Their joint state
gives every byte probabilities over the languages; a document's probabilities
are the mean over its letters. Training is backpropagation through time in
numpy on a bounded sample of labelled documents; the fitted network is a few
thousand numbers and travels to the executors with the job.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.words import by_slices, text_bytes

WINDOW = 64
UNITS = 8
UNKNOWN = "und"
#: Texts of fewer letters are too short to tell that they are in no language.
LEAST_LETTERS = 50
RESULT = "lang_pred string, score double, agreement double"

_WINDOWS_AT_ONCE = 2048
_LETTER = np.zeros(256, dtype=bool)
_LETTER[0x61:0x7B] = True
_LETTER[0x80:] = True


@dataclass
class Network:
    """`languages` and the weights: per direction the input, recurrent and candidate-bias weights, then the output's."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _initial(n_languages: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    w = {"bias": np.zeros((n_languages, 1))}
    for d in "fb":
        w[f"{d}_in"] = rng.normal(0, 0.3, (256, 3 * UNITS))
        w[f"{d}_rec"] = rng.normal(0, 1 / np.sqrt(UNITS), (3 * UNITS, UNITS))
        w[f"{d}_cand"] = np.zeros((UNITS, 1))
        w[f"{d}_out"] = rng.normal(0, 1 / np.sqrt(UNITS), (n_languages, UNITS))
    return {k: v.astype(np.float32) for k, v in w.items()}


def _states(w: dict[str, np.ndarray], d: str, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The hidden state after each byte, (byte, unit, window); `trace` collects what backpropagation needs."""
    n, length = windows.shape
    out = np.empty((length, UNITS, n), dtype=np.float32)
    h = np.zeros((UNITS, n), dtype=np.float32)
    for t in range(length) if d == "f" else range(length - 1, -1, -1):
        a = np.ascontiguousarray(w[f"{d}_in"].take(windows[:, t], axis=0, mode="wrap").T)
        g = w[f"{d}_rec"] @ h
        gates = a[: 2 * UNITS]
        gates += g[: 2 * UNITS]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset = gates[:UNITS], gates[UNITS:]
        inner = g[2 * UNITS :]
        inner += w[f"{d}_cand"]
        new = a[2 * UNITS :]
        new += reset * inner
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((t, h, keep, reset, inner, new))
        h = np.subtract(h, new, out=out[t])
        h *= keep
        h += new
    return out


def _probabilities(w: dict[str, np.ndarray], forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """(byte, language, window)."""
    scores = np.matmul(w["f_out"], forward)
    scores += np.matmul(w["b_out"], backward)
    scores += w["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _gradients(w: dict[str, np.ndarray], windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all letters."""
    trace: dict[str, list] = {"f": [], "b": []}
    states = {d: _states(w, d, windows, trace[d]) for d in "fb"}
    error = _probabilities(w, states["f"], states["b"])
    error[:, labels, np.arange(len(labels))] -= 1
    letters = _LETTER[windows].T
    error *= (letters / max(1, letters.sum())).astype(np.float32)[:, None, :]
    grads = {"bias": error.sum(axis=(0, 2))[:, None]}
    for d in "fb":
        grads[f"{d}_out"] = np.matmul(error, states[d].transpose(0, 2, 1)).sum(axis=0)
        from_output = np.matmul(w[f"{d}_out"].T, error)
        d_rec, d_cand = np.zeros_like(w[f"{d}_rec"]), np.zeros_like(w[f"{d}_cand"])
        sides = np.empty((windows.shape[1], 3 * UNITS, len(windows)), dtype=np.float32)
        dh = np.zeros((UNITS, len(windows)), dtype=np.float32)
        for t, h, keep, reset, inner, new in reversed(trace[d]):
            dh = dh + from_output[t]
            d_new = dh * (1 - keep) * (1 - new * new)
            d_keep = dh * (h - new) * keep * (1 - keep)
            d_inner = d_new * reset
            side = np.concatenate([d_keep, d_inner * inner * (1 - reset), d_inner])
            sides[t] = side
            sides[t, 2 * UNITS :] = d_new
            d_rec += side @ h.T
            d_cand += d_inner.sum(axis=1, keepdims=True)
            dh = dh * keep + w[f"{d}_rec"].T @ side
        one_hot = (windows.T.reshape(-1)[None, :] == np.arange(256, dtype=np.uint8)[:, None]).astype(np.float32)
        d_in = one_hot @ sides.transpose(0, 2, 1).reshape(-1, 3 * UNITS)
        grads |= {f"{d}_in": d_in, f"{d}_rec": d_rec, f"{d}_cand": d_cand}
    return grads


def train(texts: list[str], labels: list[str], steps: int = 240, batch: int = 192, seed: int = 7) -> Network:
    """Fit a network by Adam on windows drawn evenly over languages and, within one, evenly over bytes."""
    languages = sorted(set(labels))
    if not languages:
        return Network([], {})
    rng = np.random.default_rng(seed)
    windows, starts = _windows(pc.utf8_lower(pa.array(texts, pa.string())))
    owner = np.repeat(np.array([languages.index(x) for x in labels]), np.diff(starts))
    usable = _LETTER[windows].any(axis=1)
    pools = [p for p in (np.flatnonzero(usable & (owner == k)) for k in range(len(languages))) if len(p)]
    w = _initial(len(languages), rng)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, (steps if pools else 0) + 1):
        chosen = np.concatenate([rng.choice(p, -(-batch // len(pools))) for p in pools])
        drawn = windows[chosen].copy()
        cut = rng.integers(4, 2 * WINDOW, len(drawn))
        drawn[np.arange(WINDOW) >= cut[:, None]] = 0
        for k, g in _gradients(w, drawn, owner[chosen]).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            rate = 0.02 * min(1, 2 - 2 * step / (steps + 1))
            w[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return Network(languages, w)


def _windows(lowered: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows (zero bytes fill the last of each), and where each text's windows start."""
    data, at = text_bytes(lowered)
    counts = -(-np.diff(at) // WINDOW)
    starts = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(int(starts[-1]) * WINDOW, dtype=np.uint8)
    for k, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
        out[starts[k] * WINDOW : starts[k] * WINDOW + b - a] = data[a:b]
    return out.reshape(-1, WINDOW), starts


def predict(network: Network, texts: pa.Array) -> pa.StructArray:
    """Language, its mean probability over the text's letters, and the share of letters that are labelled with it."""
    has_letter = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False), dtype=bool)
    n_languages = len(network.languages)
    if not n_languages:
        nothing = np.zeros(len(texts))
        return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array(nothing), pa.array(nothing)],
                                          ["lang_pred", "score", "agreement"])
    windows, starts = _windows(pc.utf8_lower(texts))
    windows = np.asfortranarray(windows)
    pooled = np.zeros((len(windows) + 1, 2 * n_languages + 1))
    for at in range(0, len(windows), _WINDOWS_AT_ONCE):
        part = windows[at : at + _WINDOWS_AT_ONCE]
        p = _probabilities(network.weights, _states(network.weights, "f", part), _states(network.weights, "b", part))
        letters = _LETTER[part].T.astype(np.float32)[:, None, :]
        best = p >= p.max(axis=1, keepdims=True)
        rows = slice(at + 1, at + 1 + len(part))
        pooled[rows, :n_languages] = (p * letters).sum(axis=0).T
        pooled[rows, n_languages:-1] = (best * letters).sum(axis=0).T
        pooled[rows, -1] = letters.sum(axis=(0, 1))
    np.cumsum(pooled, axis=0, out=pooled)
    sums = pooled[starts[1:]] - pooled[starts[:-1]]
    means = sums[:, :-1] / np.maximum(1, sums[:, -1:])
    choice = means[:, :n_languages].argmax(axis=1)
    rows = np.arange(len(texts))
    names = np.where(has_letter, np.array(network.languages, dtype=object)[choice], UNKNOWN)
    score, agreement = (np.clip(np.where(has_letter, means[rows, k], 0.0), 0, 1) for k in (choice, n_languages + choice))
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(agreement)],
                                      ["lang_pred", "score", "agreement"])


def labelled_sample(docs: DataFrame, key: str, text: str, label: str, per_language: int) -> DataFrame:
    """Up to `per_language` labelled rows of each language, chosen by a hash of their key."""
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    keys = (
        docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
        .select(key, label)
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= per_language)
        .select(key)
    )
    return docs.join(F.broadcast(keys.distinct()), key, "left_semi").where(F.col(label).isNotNull()).select(text, label)


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", per_language: int = 250) -> Network:
    """Train on at most `per_language` documents of each language; only texts and labels are learned from."""
    rows = sorted((r[1], r[0]) for r in labelled_sample(docs, key, text, label, per_language).toLocalIterator())
    return train([t for _, t in rows], [lang for lang, _ in rows])


def language(network: Network, text: str | Column) -> Column:
    """A struct column (`RESULT`) with the language of each text; `und` for null texts and texts without a letter."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_slices(lambda part: predict(network, part), texts)

    return F.arrow_udf(run, RESULT)(text)


def _has_letters(text: Column, n: int) -> Column:
    return F.coalesce(text.rlike(rf"^(?:\P{{L}}*+\p{{L}}){{{n}}}"), F.lit(False))


def least_score(network: Network, held_out: DataFrame, text: str = "text", label: str = "lang") -> float:
    """The score below which a text is in none of the network's languages.

    It lies halfway between an even guess and the lowest score of all labelled
    texts that the network was not trained on. Without such texts, or with
    fewer than two languages to choose from, nothing can be told and it is 0.
    """
    if len(network.languages) < 2:
        return 0.0
    labelled = held_out.where(F.col(label).isNotNull() & _has_letters(F.col(text), LEAST_LETTERS))
    lowest = labelled.select(language(network, text)["score"].alias("score")).agg(F.min("score")).first()[0]
    return 0.0 if lowest is None else (lowest + 1 / len(network.languages)) / 2


def in_a_language(network: Network, least: float, docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` whose text has a letter and, if it is long enough to judge, a score of `least` or more."""
    lettered = docs.where(_has_letters(F.col(text), 1))
    if not least:
        return lettered
    scored = lettered.withColumn("_language", language(network, text))
    return scored.where(~_has_letters(F.col(text), LEAST_LETTERS) | (F.col("_language.score") >= least)).drop("_language")


def with_language(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """`docs` with the columns of `RESULT`, which replace columns of the same names."""
    columns = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "agreement")]
    found = docs.withColumn("_language", language(network, text))
    return found.select(*(F.col(f"`{c}`") for c in columns), "_language.*")
