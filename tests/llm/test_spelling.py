"""Spelling variants against edit distances worked out pair by pair."""

from __future__ import annotations

import random

import pytest

from khata.llm import spelling
from khata.llm.spelling import count_words, spelling_variants, word_runs


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def expected(counts, ratio=10):
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form = best if best is not None and counts[best] >= ratio * n else None
        out[w] = [n, len(near), form, counts[form] if form else None]
    for w, row in out.items():
        root = w
        while out[root][2]:
            root = out[root][2]
        row.append(root)
    return {w: tuple(r) for w, r in out.items()}


def vocabulary():
    pick = random.Random(5)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 9))) for _ in range(500)}
    words |= {"a" * n for n in range(1, 12)} | {"international" + "".join(pick.choices("abcd", k=4)) for _ in range(150)}
    words |= {"x" * 3000 + c for c in ("", "a", "b", "ab")} | {"漢字😀", "漢字", "漢😀", "漢字😀x"}
    return {w: int(10 ** pick.uniform(0, 5)) for w in sorted(words)}


@pytest.mark.parametrize("block_letters", [100_000, 400])
def test_variants_match_brute_force_also_when_blocks_are_split(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 20)
    counts = vocabulary()
    rows = [(w, n, "clash") for w, n in counts.items()] + [(None, 5, ""), ("", 7, "")]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long, form string")).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected(counts)


def test_repeated_words_add_up_and_no_words_give_no_rows(spark):
    counts = spark.createDataFrame([("colour", 4), ("colour", 6), ("color", 100), ("colr", 1)], "word string, n long")
    rows = {r.word: (r.n, r.form, r.root) for r in spelling_variants(counts).collect()}
    assert rows == {"colour": (10, "color", "color"), "color": (100, None, "color"), "colr": (1, "color", "color")}
    assert spelling_variants(counts.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Éclair ÉCLAIR-eclair's x1éclair"), (2, None), (3, ""), (4, "éclair " * 20_000)], "doc_id long, text string")
    words = word_runs(docs, 6)
    assert sorted(r.word for r in words.where("doc_id < 4").collect()) == ["eclair", "Éclair", "Éclair", "éclair"]
    counts = {r.word: r.n for r in count_words(words, 6, 2).collect()}
    assert counts == {"Éclair": 2, "éclair": 20_001}
