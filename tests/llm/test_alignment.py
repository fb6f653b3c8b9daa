"""Token alignment against a plain reading of whole texts with the two tokenizers."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tablescope.llm.alignment import SUMS, Vocabularies, with_alignment
from tablescope.llm.vectors import MinimalHash, summed

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARIES = Vocabularies(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model"))


def _byte_of():
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _expected(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    a_tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_file=VOCABULARIES.pieces)
    byte_of, aligned = _byte_of(), {}
    for key, text in texts.items():
        a = a_tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_tokenizer.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in a_tokenizer.id_to_token(k)) for k in a]
        b_bytes = [bytes([int(b_tokenizer.id_to_piece(k)[3:5], 16)]) if b_tokenizer.is_byte(k) else b_tokenizer.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            aligned[key] = ([], [], [], [])
            continue
        spans = []
        for tokens in (a_bytes, b_bytes):
            ends = np.cumsum([len(t) for t in tokens]).tolist()
            spans.append(list(zip([0, *ends], ends)))
        links = [(a[i], b[j]) for i, (s, e) in enumerate(spans[0]) for j, (s2, e2) in enumerate(spans[1]) if max(s, s2) < min(e, e2)]
        groups, i, j = [], 0, 0
        for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            ids = [[], []]
            while i < len(a) and spans[0][i][1] <= end:
                ids[0].append(str(a[i]))
                i += 1
            while j < len(b) and spans[1][j][1] <= end:
                ids[1].append(str(b[j]))
                j += 1
            groups.append("|".join(",".join(x) for x in ids))
        aligned[key] = (a, b, groups, links)
    counts = Counter(link for _, _, _, links in aligned.values() for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return {
        key: (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "", len(a), len(b), len(groups), len(links),
              sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        for key, (a, b, groups, links) in aligned.items()
    }


@pytest.mark.parametrize("pairs_per_table", [1_000_000, 150])
def test_alignment_equals_whole_texts(table, pairs_per_table):
    rng = random.Random(4)
    parts = ["the", "naïve", "Größe", "x1", "don't", "\n", "  ", " \n ", "\t", "日本語", "🙂", "42,000", "<|endoftext|>", "<0x41>", "</s>", " ", "ab\n\ncd", "--", "é", "\x00", "\x1c"]
    texts = {0: None, 1: "", 2: " ", 3: "   ", 4: " lead", 5: "trail ", 6: "a▁b", 7: "▁", 8: "q" * 5000, 9: "　x y"}
    for k in range(10, 60):
        texts[k] = "".join(rng.choice(parts) + rng.choice([" ", " ", " ", "", "  "]) for _ in range(rng.randint(1, 40)))
    docs = table("doc_id bigint, text string, n_a string, pair string", [(k, t, "x", "y") for k, t in texts.items()] + [(10, texts[10], "", "")])
    got = [(r.doc_id, (r.groups_sha256, *(r[c] for c in SUMS))) for r in with_alignment(docs, VOCABULARIES, pairs_per_table=pairs_per_table).collect()]
    expected = _expected({**texts, 10.5: texts[10]})
    assert sorted(got) == sorted((int(k), v) for k, v in expected.items())


def test_alignment_of_nothing(table):
    assert with_alignment(table("doc_id bigint, text string", []), VOCABULARIES).count() == 0
    assert with_alignment(table("doc_id bigint, text string", [(1, None)]), VOCABULARIES).first().n_links == 0


def test_minimal_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 20_000))
    hashed = MinimalHash(keys)
    assert sorted(hashed.find(keys).tolist()) == list(range(len(keys)))
    assert hashed.find(keys + 1).max() < len(keys)
    assert len(MinimalHash(keys[:0]).find(keys[:3])) == 3


def test_sums_over_partitions(spark):
    def add(total, batch):
        total += np.bincount(np.asarray(batch.column(0)), minlength=len(total))

    assert summed(spark.range(0, 50, numPartitions=7), 50, add).tolist() == [1] * 50
    assert summed(spark.range(0), 3, add).tolist() == [0, 0, 0]
