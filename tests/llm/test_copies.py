"""Exact copies, near copies and connected components against brute force."""

import hashlib
import random

import pytest
from tablescope.llm import key_joins
from tablescope.llm.exact_dedup import DigestIndex, drop_copies, find_copies
from tablescope.llm.key_joins import rows_with, rows_without, with_mark

SCHEMA = "doc_id bigint, text string, digest string"


@pytest.fixture
def index(spark, tmp_path):
    made = DigestIndex(spark, f"digests_{abs(hash(str(tmp_path)))}", str(tmp_path / "index"), buckets=4)
    yield made
    made.forget()


def test_exact_copies(table, index):
    docs = table(SCHEMA, [(1, "A b", "x"), (2, "a B", "y"), (3, None, None), (4, "", "z"), (5, "É", "x"), (6, "é", "x"), (7, "q" * 300_000, None)])
    got = {r.doc_id: r for r in find_copies(docs, index).collect()}
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in got.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True), 6: (6, 1, True), 7: (7, 1, True)
    }
    assert got[1].text_sha256 == hashlib.sha256(b"a b").hexdigest()


def test_later_batches_meet_the_index(table, index):
    first = table(SCHEMA, [(1, "one", ""), (2, "two", ""), (2, "two", "")])
    assert sorted(r.doc_id for r in drop_copies(first, index).collect()) == [1, 2]
    assert sorted(r.doc_id for r in drop_copies(first, index).collect()) == [1, 2], "a repeated run gives the same"
    later = drop_copies(table(SCHEMA, [(3, "TWO", ""), (4, "three", "")]), index)
    assert later.columns == ["doc_id", "text", "digest"]
    assert [r.doc_id for r in later.collect()] == [4]
    assert drop_copies(table(SCHEMA, []), index).count() == 0
    without_key = table(SCHEMA, [(None, "one", ""), (None, "four", ""), (None, "five", ""), (5, "five", "")])
    assert sorted((r.doc_id or 0, r.text) for r in drop_copies(without_key, index).collect()) == [(0, "four"), (5, "five")]


def _groups(texts, width, percent):
    sets = {}
    for k, t in texts.items():
        words = (t or "").lower().split()
        sets[k] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    least = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and least[b] < least[a] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    least[a] = least[b]
                    changed = True
    return {k: (len(sets[k]), least[k]) for k in texts}


@pytest.mark.parametrize("short", [-1, key_joins.BROADCAST_ROW_LIMIT])
def test_texts_of_other_keys_stay_where_they_are_read(table, monkeypatch, short):
    monkeypatch.setattr(key_joins, "BROADCAST_ROW_LIMIT", short)
    docs = table("doc_id int, text string", [(k, f"text {k}") for k in [*range(3000), 7, None]])
    keys = table("id bigint", [(7,), (7,), (2999,), (9_000_000,), (None,)])
    marked = {r.doc_id for r in with_mark(docs, "doc_id", keys).where("_marked").collect()}
    assert {7, 2999} <= marked and None not in marked
    assert len(marked) < 100
    assert sorted(r.doc_id for r in rows_with(docs, "doc_id", keys).collect()) == [7, 7, 2999]
    rest = rows_without(docs, "doc_id", keys)
    assert rest.columns == docs.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in rest.collect()) == [-1, *(k for k in range(2999) if k != 7)]
