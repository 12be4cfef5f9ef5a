"""Spelling variants against all pairs, on words made up for the tests."""

import random
from collections import Counter

import pytest

from eventmart.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(words):
    near = {w: [o for o in words if _near(w, o)] for w in words}
    best = {w: min(others, key=lambda o: (-words[o], o)) for w, others in near.items() if others}
    form = {w: o for w, o in best.items() if words[o] >= 5 * words[w]}
    rows = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return Counter(rows)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(11)
    found = {"".join(rng.choices("abcé", k=rng.randint(3, 7))) for _ in range(400)}
    found |= {"listen", "silent", "enlist", "aaaaaaaa", "aaaaaaaaa", "z" * 3000, "z" * 2999}
    return {w: 5 ** rng.randint(0, 6) for w in sorted(found)}


@pytest.mark.parametrize(("box", "small"), [(4096, 32), (4, 2)], ids=["one box", "many boxes"])
def test_near_words_are_all_found(spark, words, monkeypatch, box, small):
    monkeypatch.setattr(spelling, "BOX", box)
    monkeypatch.setattr(spelling, "SMALL_BOX", small)
    rows = [(w, n, "clash") for w, n in words.items()]
    got = spelling.group_spellings(spark.createDataFrame(rows, "word string, n int, form string"))
    assert Counter(map(tuple, got.collect())) == _expected(words)


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0


def test_letter_runs(spark):
    from pyspark.sql import functions as F

    texts = [("Déjà-VU x2 ÀB",), ("",), (None,), ("12 34",)]
    got = spark.createDataFrame(texts, "text string").select(spelling.letter_runs(F.col("text"))).collect()
    assert [r[0] for r in got] == [["déjà", "vu", "x", "Àb"], [], None, []]


def test_a_search_reaches_every_box_within_one_edit():
    words = ["abcd", "abce", "bbbb", "dcba", "aabb", "eeee"]
    counts = spelling.letter_counts(words)
    tree = spelling.build_tree(counts, 1)
    own = {i: box for box, rows in spelling.search(tree, counts, 0, 0) for i in rows}
    reached = {(i, box) for box, rows in spelling.search(tree, counts, 1, 1) for i in rows}
    assert {(0, own[1]), (1, own[0]), (0, own[3])} <= reached
    assert (0, own[5]) not in reached
