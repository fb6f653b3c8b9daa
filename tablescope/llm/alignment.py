"""How the tokens of two tokenizers lie over each other, and how often each pair of tokens does in a whole corpus.

One tokenizer is a byte-level BPE (its ids are called A), the other a
sentence-piece BPE with byte fallback (B). Both cut before a space that follows
another character and precedes a word, so texts are aligned run by run, and each
distinct run of some megabytes of text only once.

A first pass over the documents gathers the linked pairs of ids. A minimal
perfect hash numbers the distinct pairs, vectors of counts indexed by that
number are summed over all partitions, and a second pass aligns the documents
again to look up their pairs. The keys are kept beside the counts, so a pair
that the hash does not know can't take another's count.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.vectors import MinimalHash, summed
from tablescope.llm.words import byte_slices, slice_sums
from tablescope.session import Scratch

#: Distinct pairs per lookup table: about 25 bytes each in every Python worker. More pairs take more passes.
PAIRS_PER_TABLE = 4_000_000
#: Texts are aligned together up to this size; longer ones alone.
BYTES_AT_ONCE = 1 << 23
RUNS_AT_ONCE = 4000
SUMS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

# How the byte-level vocabulary splits text before merging bytes.
_BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RUN_STARTS = re.compile(r"(?<=[^ ]) (?=\S)")


@dataclass(frozen=True)
class Vocabularies:
    """Paths of the two vocabularies: ranks of byte strings (A) and a sentence-piece model (B)."""

    byte_ranks: str
    pieces: str


@dataclass
class Alignment:
    """Many runs: which are `spelled` byte for byte, their figures, groups as text, and links one run after another."""

    spelled: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray
    groups: pa.Array


def _spelling(tokens: pa.Array, ids: np.ndarray) -> bytes:
    return bytes(tokens.take(pa.array(ids)).buffers()[2] or b"")


class Aligner:
    def __init__(self, vocabularies: Vocabularies):
        import sentencepiece
        import tiktoken

        with open(vocabularies.byte_ranks, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._a = tiktoken.Encoding("bytes", pat_str=_BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=vocabularies.pieces)
        tokens = {rank: token for token, rank in ranks.items()}
        self._a_bytes = pa.array([tokens.get(k, b"") for k in range(max(tokens) + 1)])
        self._b_bytes = pa.array(
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(k) else piece.replace("▁", " ").encode()
            for k in range(self._b.get_piece_size()) for piece in [self._b.id_to_piece(k)]
        )
        self._a_sizes, self._b_sizes = (np.asarray(pc.binary_length(x)) for x in (self._a_bytes, self._b_bytes))
        self._n_names = max(len(self._a_bytes), len(self._b_bytes))
        # Every id followed by each mark that may stand behind it.
        self._names = pa.array([f"{k}{mark}".encode() for mark in ",|;" for k in range(self._n_names)])

    def _encode(self, runs: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tokens of runs that follow each other, and whether both vocabularies spell each run byte for byte."""
        text = " ".join(runs)
        a, b = (np.array(x, dtype=np.int64) for x in (self._a.encode_ordinary(" " + text), self._b.encode(text)))
        if all(_spelling(names, ids) == f" {text}".encode() for names, ids in ((self._a_bytes, a), (self._b_bytes, b))):
            yield a, b, np.ones(len(runs), dtype=bool)
        elif len(runs) == 1:
            yield a[:0], b[:0], np.zeros(1, dtype=bool)
        else:
            yield from self._encode(runs[: len(runs) // 2])
            yield from self._encode(runs[len(runs) // 2 :])

    def align(self, runs: pa.Array) -> Alignment:
        """Align distinct runs, each as it stands after a space."""
        listed = runs.to_numpy(zero_copy_only=False).tolist()
        # A run that ends in a space would change how the next one begins.
        cuts = sorted({*range(0, len(listed), RUNS_AT_ONCE), len(listed), *(np.flatnonzero(pc.ends_with(runs, " ")) + 1).tolist()})
        parts = [p for i, j in itertools.pairwise(cuts) for p in self._encode(listed[i:j])]
        a, b, spelled = (np.concatenate(x) for x in zip((np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)), *parts))
        run_starts = np.concatenate([[0], np.cumsum(np.where(spelled, np.asarray(pc.binary_length(runs)) + 1, 0))])
        ends_a, ends_b = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])

        # Between two neighbouring token ends lies one token of each kind: a link.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        again = np.flatnonzero(ends[1:] == ends[:-1])
        common, ends = ends[again], np.delete(ends, again)
        links = (a[np.searchsorted(ends_a, ends)] << 32) | b[np.searchsorted(ends_b, ends)]
        n_a, n_b, n_groups, n_links = (np.diff(np.searchsorted(x, run_starts, side="right")) for x in (ends_a, ends_b, common, ends))

        # All tokens in the order of the text of groups, each with the mark behind it.
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        closes_a = np.diff(group_a, append=-1) != 0
        closes_b = np.diff(group_b, append=-1) != 0
        codes = np.concatenate([a + self._n_names * closes_a, b + 2 * self._n_names * closes_b])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        named = self._names.take(pa.array(codes[order]))
        _, offsets, data = named.buffers()
        at = np.frombuffer(offsets, dtype=np.int32)[np.concatenate([[0], np.cumsum(n_a + n_b)])]
        groups = pa.Array.from_buffers(pa.binary(), len(runs), [None, pa.py_buffer(at.tobytes()), data])
        return Alignment(spelled, n_a, n_b, n_groups, n_links, links, groups)


class PairTable:
    """Corpus-wide counts of pairs and whether each is its B id's highest, found by minimal perfect hash."""

    def __init__(self, pairs: np.ndarray):
        self.hash = MinimalHash(pairs)
        self.keys = np.empty_like(pairs)
        self.keys[self.hash.find(pairs)] = pairs
        self.counts = np.zeros(len(pairs), dtype=np.int64)
        self.best = np.zeros(len(pairs), dtype=bool)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and mark of each pair; zero for pairs of other tables."""
        if not len(self.keys):
            return np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=bool)
        at = self.hash.find(pairs)
        known = self.keys[at] == pairs
        return np.where(known, self.counts[at], 0), known & self.best[at]


@functools.cache
def _worker_aligner(vocabularies: Vocabularies) -> Aligner:
    return Aligner(vocabularies)


def _by_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct runs of some texts, the number of the run at each place, and where each text's runs start (null and empty texts have none)."""
    present = np.asarray(pc.fill_null(pc.not_equal(texts, ""), False), dtype=bool)
    filled = texts.filter(pa.array(present))
    parts = pc.split_pattern(filled, " ")
    listed = parts.flatten().dictionary_encode()
    lengths = np.asarray(pc.list_value_length(parts))
    odd = np.array([not p or p[0].isspace() for p in listed.dictionary.to_numpy(zero_copy_only=False)], dtype=bool)
    irregular = slice_sums(odd[np.asarray(listed.indices)], np.concatenate([[0], np.cumsum(lengths)])) > 0
    if irregular.any():  # more than one space on end, or other white space behind one
        again = pa.array([_RUN_STARTS.split(t) for t in filled.filter(pa.array(irregular)).to_pylist()], parts.type)
        places = np.argsort(np.argsort(irregular, kind="stable"), kind="stable")
        parts = pa.concat_arrays([parts.filter(pa.array(~irregular)), again]).take(pa.array(places))
        listed, lengths = parts.flatten().dictionary_encode(), np.asarray(pc.list_value_length(parts))
    counts = np.zeros(len(texts) + 1, dtype=np.int64)
    counts[1:][present] = lengths
    return listed.dictionary, np.asarray(listed.indices), np.cumsum(counts)


def linked_pairs(docs: DataFrame, vocabularies: Vocabularies, text: str = "text") -> DataFrame:
    """`pair` (A id times 2**32 plus B id) and `n`, its links in some of the documents; a pair may have several rows."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(vocabularies)
        pairs, n = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for part in byte_slices(batch.column(0), BYTES_AT_ONCE):
                runs, places, starts = _by_runs(batch.column(0)[part])
                found = aligner.align(runs)
                whole = slice_sums(~found.spelled[places], starts) == 0
                times = np.bincount(places[np.repeat(whole, np.diff(starts))], minlength=len(runs))
                pairs, at = np.unique(np.concatenate([pairs, found.links]), return_inverse=True)
                n = np.bincount(at, weights=np.concatenate([n, np.repeat(times, found.n_links)]), minlength=len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[n > 0]), pa.array(n[n > 0])], ["pair", "n"])

    return docs.select(text).mapInArrow(gather, "pair bigint, n bigint")


def count_tables(pairs: DataFrame, pairs_per_table: int = PAIRS_PER_TABLE) -> list[PairTable]:
    """The counts of all distinct pairs, in tables of bounded size."""
    distinct = Scratch(pairs.sparkSession, "token-pairs").keep(pairs.select("pair").distinct(), "distinct")
    n_tables = max(1, -(-distinct.count() * 5 // (4 * pairs_per_table))) if pairs_per_table else 1
    part = F.pmod(F.xxhash64("pair"), F.lit(n_tables))
    tables, highest = [], np.zeros(0, dtype=np.int64)
    for k in range(n_tables):
        table = PairTable(distinct.where(part == k).toArrow().column("pair").to_numpy())

        def add(total: np.ndarray, batch: pa.RecordBatch, numbers: MinimalHash = table.hash) -> None:
            total += np.bincount(numbers.find(np.asarray(batch.column(0))), weights=np.asarray(batch.column(1)), minlength=len(total)).astype(np.int64)

        table.counts = summed(pairs.where(part == k), len(table.keys), add)
        b = table.keys & 0xFFFFFFFF
        highest = np.concatenate([highest, np.zeros(max(0, b.max(initial=-1) + 1 - len(highest)), dtype=np.int64)])
        np.maximum.at(highest, b, table.counts)
        tables.append(table)
    for table in tables:
        table.best = table.counts == highest[table.keys & 0xFFFFFFFF]
    return tables


def _aligned(docs: DataFrame, vocabularies: Vocabularies, table: PairTable, key: str, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(table)
    kind = docs.select(key).schema.add("groups_sha256", "string")
    for name in SUMS:
        kind = kind.add(name, "long")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(vocabularies)
        for batch in batches:
            for part in byte_slices(batch.column(1), BYTES_AT_ONCE):
                runs, places, starts = _by_runs(batch.column(1)[part])
                found = aligner.align(runs)
                count, best = shared.value.find(found.links)
                links = np.concatenate([[0], np.cumsum(found.n_links)])
                sums = [found.n_a, found.n_b, found.n_groups, found.n_links, slice_sums(best, links), slice_sums(count, links)]
                whole = (slice_sums(~found.spelled[places], starts) == 0) & (np.diff(starts) > 0)
                _, offsets, data = found.groups.cast(pa.large_binary()).take(pa.array(places)).buffers()
                ends = np.frombuffer(offsets, dtype=np.int64)[starts].tolist() if len(places) else [0] * len(starts)
                text = memoryview(data or b"")
                digests = [hashlib.sha256(text[i : j - 1]).hexdigest() if ok else "" for ok, i, j in zip(whole.tolist(), ends, ends[1:])]
                columns = [pa.array(np.where(whole, slice_sums(x[places], starts), 0)) for x in sums]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(digests, pa.string()), *columns], kind.names)

    return docs.select(key, text).mapInArrow(describe, kind)


def with_alignment(docs: DataFrame, vocabularies: Vocabularies, key: str = "doc_id", text: str = "text", pairs_per_table: int = PAIRS_PER_TABLE) -> DataFrame:
    """Per row of `docs`: `key`, digest of its groups, and `SUMS`.

    Tokens are those of a space and the text. Places where tokens of both
    kinds end cut them into groups; a link is an A and a B token that share a
    byte. `n_best` counts links that no other link of their B id outnumbers in
    the corpus, `count_sum` adds up the corpus-wide counts of all links. Null
    and empty texts, and those that a vocabulary can't spell byte for byte,
    have no tokens: zeros and an empty digest, and they count nowhere.
    """
    scratch = Scratch(docs.sparkSession, "alignment")
    tables = count_tables(scratch.keep(linked_pairs(docs, vocabularies, text), "pairs"), pairs_per_table)
    if len(tables) == 1:
        return _aligned(docs, vocabularies, tables[0], key, text)
    parts = [scratch.keep(_aligned(docs, vocabularies, t, key, text), f"table-{k}") for k, t in enumerate(tables)]
    every = functools.reduce(DataFrame.unionByName, parts)
    same = [c for c in every.columns if c not in ("n_best", "count_sum")]
    # Equal rows of `docs` meet here, so the sums are shared out among them again.
    copies = F.count("*") / len(tables)
    found = every.groupBy(*same).agg(copies.cast("int").alias("_copies"), *(F.sum(c).alias(c) for c in ("n_best", "count_sum")))
    shares = [(F.col(c) / F.col("_copies")).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*same, *shares)
