"""Quality rules against a plain reading of the texts, and their verdicts on texts of two kinds."""

import random
import re
from collections import Counter

from tablescope.llm.quality_rules import _trusted_counts, judged, run_counts


def _figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_figures_equal_a_plain_reading(table):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a b\na b\n A b\n\n\n \n", "É#|ü " * 30, "one two three four five six seven eight " * 2, "x" * 400_000, "a\x1cb c\x85d e f"]
    for _ in range(60):
        words = ["w", "W", "<b>", "ñandú", "日本", "\n", "\n", "%%"]
        texts.append(" ".join(rng.choice(words[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 60))))
    docs = table("doc_id bigint, text string, score string", [(k, t, "x") for k, t in enumerate(texts)])
    for r in judged(docs, table("doc_id bigint", [(3,), (None,), (3,)])).collect():
        n = _figures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0])
        assert not (r.kept and r.base_failed)


def test_unlike_texts_are_rejected(table):
    rng = random.Random(3)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "to", "vi"]

    def word():
        return "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))

    good = {k: " ".join(word() for _ in range(rng.randint(25, 200))) for k in range(400)}
    junk = {k: " ".join(word().upper() + "!!" for _ in range(rng.randint(25, 200))) for k in range(400, 500)}
    docs = table("doc_id bigint, text string", list((good | junk).items()))
    kept = {r.doc_id for r in judged(docs, table("doc_id bigint", [(k,) for k in range(150)])).where("kept").collect()}
    assert not kept & set(junk)
    assert len(kept) >= 0.99 * len(good)
    assert judged(docs, table("doc_id bigint", [])).where("kept").count() == 500, "nothing to compare with"


def test_judging_nothing(table):
    assert judged(table("doc_id bigint, text string", []), table("doc_id bigint", [(1,)])).count() == 0


def test_trusted_texts_are_counted_without_a_shuffle_of_texts(table):
    docs = table("doc_id int, text string", [(k, f"text number {k}") for k in [*range(40_000), 7, None]])
    ids = table("_trusted bigint", [(k,) for k in range(0, 40_000, 40)] + [(7,)])
    plain = docs.join(ids, docs.doc_id == ids._trusted, "left_semi")
    assert (_trusted_counts(docs, ids, "doc_id", "text") == run_counts(plain, "text")).all()
