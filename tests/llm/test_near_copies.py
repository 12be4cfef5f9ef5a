"""Near-duplicate documents against all pairs of shingle sets, on texts made up for the tests."""

import random

import pytest

from eventmart.llm import near_copies

SCHEMA = "doc_id long, text string, row string, component_id string"


def _shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def _components(rows):
    """Smallest id reachable from each row by links of at least 85%."""
    sets = [_shingles(t) for _, t in rows]
    root = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    low = min((r for r in (root[a], root[b]) if r is not None), default=None)
                    if root[a] != low or root[b] != low:
                        root[a] = root[b] = low
                        changed = True
    return [(i, len(s), r) for (i, _), s, r in zip(rows, sets, root)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    text = lambda n: [rng.choice("oak elm ash fir yew box may bay".split()) + str(rng.randrange(40)) for _ in range(n)]
    texts = []
    for n in (4, 12, 40, 90, 200):
        base = text(n)
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(n)] = "changed"
            texts.append(" \t".join(copy).upper())
    rng.shuffle(texts)
    odd = ["", None, " \n ", "one", "ONE", "one two", "one two", "two one", " ".join(text(4000))]
    rows = list(enumerate([*texts, *odd]))
    return [*rows, rows[0], (rows[1][0], "another text under a known id"), (None, texts[2]), (None, "nobody knows my number")]


@pytest.mark.parametrize(("tile", "texts"), [(2048, 1024), (3, 4)], ids=["whole groups", "tiles"])
def test_groups_equal_those_of_all_pairs(spark, rows, monkeypatch, tile, texts):
    monkeypatch.setattr(near_copies, "TILE", tile)
    monkeypatch.setattr(near_copies, "TILE_TEXTS", texts)
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in rows], SCHEMA)
    got = [tuple(r) for r in near_copies.near_copies(docs).collect()]
    assert sorted(got, key=str) == sorted(_components(rows), key=str)


def test_no_documents(spark):
    assert near_copies.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
