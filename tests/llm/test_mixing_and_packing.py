"""Targets of the source mix against repeated sharing, and packings against their bounds."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablescope.llm.mixing import cycling_weights, mix, repetitions, word_count
from tablescope.llm.packing import best_fit_decreasing, fewest_bins, pack
from tablescope.llm.tokens import TEXTS_AT_ONCE, piece_batches, tokenized_pieces

SCHEMA = "doc_id bigint, source string, text string, size string"


def _targets(sizes, weights, share, most):
    total, capped = share * sum(sizes.values()), {}
    while True:
        left = {s: w for s, w in weights.items() if s not in capped}
        rest = total - sum(capped.values())
        shares = {s: rest * w / sum(left.values()) for s, w in left.items()}
        above = {s: most * sizes[s] for s in left if shares[s] > most * sizes[s]}
        if not above:
            return capped | shares
        capped |= above


def test_mix_reaches_targets(table):
    rows = [(i, [None, "a", "b", "c"][i % 7 % 4], "w " * (i % 13), "x") for i in range(600)]
    docs = table(SCHEMA, rows)
    weights = cycling_weights(docs, "source", [5, 2, 1])
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5, "b": 2, "c": 1, None: 5}
    got = repetitions(docs.select("doc_id", "source", word_count("text").alias("size")), weights).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2
    expected = _targets(sizes, {"a": 5, "b": 2, "c": 1, None: 5}, 1.5, 2.0)
    for s, target in expected.items():
        assert targets[s] == pytest.approx(target)
        assert taken[s] == pytest.approx(target, rel=0.02)
    copies = sorted(r.doc_id for r in got for _ in range(r.copies))
    mixed = mix(docs, weights)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == copies


def test_mix_takes_keys_by_source(table):
    rows = [(k % 40 if k % 7 else None, "ab"[k // 40], "w " * (1 + 9 * (k // 40)), 1) for k in range(80)]
    docs = table("doc_id bigint, source string, text string, copies int", rows)
    weights = table("source string, weight int", [("a", 1), ("b", 1)])
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    expected = sorted((r.doc_id or -1, r.source) for r in repetitions(sizes, weights).collect() for _ in range(r.copies))
    assert sorted((r.doc_id or -1, r.source) for r in mix(docs, weights).collect()) == expected


def test_mix_of_nothing(table):
    docs = table(SCHEMA, [])
    assert mix(docs, cycling_weights(docs, "source", [1])).count() == 0
    blank = table(SCHEMA, [(1, "a", None, ""), (2, "b", " ", "")])
    assert mix(blank, cycling_weights(blank, "source", [1])).count() == 0


def test_best_fit_and_bound():
    rng = np.random.default_rng(2)
    for _ in range(50):
        capacity = int(rng.integers(5, 60))
        lengths = rng.integers(1, capacity + 1, int(rng.integers(1, 80)))
        bins, offsets = best_fit_decreasing(lengths, capacity)
        for b in range(bins.max() + 1):
            inside = sorted((offsets[i], lengths[i]) for i in np.flatnonzero(bins == b))
            assert [o for o, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))]
            assert sum(n for _, n in inside) <= capacity
        assert fewest_bins(lengths, capacity) <= bins.max() + 1
    assert fewest_bins(np.array([6, 6, 6]), 10) == 3


def test_pack_exchanges_between_partitions(table):
    rng = np.random.default_rng(4)
    rows = [(i, int(n)) for i, n in enumerate(rng.integers(1, 101, 400))] + [(0, 50), (0, 50)]
    packed = pack(table("doc_id bigint, length int", rows), ["doc_id"], capacity=100, per_partition=60).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == sorted(rows)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for inside in sequences.values():
        inside.sort()
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))]
        assert sum(n for _, n in inside) <= 100
    assert len(sequences) <= 1.05 * fewest_bins(np.array([n for _, n in rows]), 100)
    assert pack(table("doc_id bigint, length int", []), ["doc_id"]).count() == 0


def test_pieces_equal_the_tokenizer(table):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, World! it's 42.", None, "", "Émile  naïve\tΣΑΣ <|endoftext|> x\x1cy", "word " * 50, "end."]
    docs = table("doc_id bigint, text string", list(enumerate(texts)))
    got = defaultdict(list)
    for r in sorted(tokenized_pieces(docs, path, end_id=1, longest=16).collect()):
        assert r.start == len(got[r.doc_id]) and r.length * 4 == len(r.ids) <= 64
        got[r.doc_id] += np.frombuffer(r.ids, dtype="<u4").tolist()
    tokenizer = Tokenizer.from_file(path)
    assert dict(got) == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(texts)}


def test_ids_leave_the_worker_some_texts_at_a_time():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sizes = [len(found) for found in piece_batches(iter([pa.array(["some words"] * (2 * TEXTS_AT_ONCE + 1)), pa.array([None], pa.string())]), path, 1, 16)]
    assert sizes == [TEXTS_AT_ONCE, TEXTS_AT_ONCE, 1, 1]
