import random

import numpy as np
import pytest

from claimflow.llm import near_duplicates as nd
from claimflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string"


def _expected(docs, k, percent=80):
    """Components by comparing every pair of word-shingle sets."""
    sets = {}
    for doc_id, text in docs:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def _copies(rng, n, edits):
    """A made-up text and copies of it that each have some words replaced."""
    words = [f"w{rng.randrange(10_000)}" for _ in range(120)]
    for _ in range(n):
        own = list(words)
        for _ in range(rng.randrange(edits + 1)):
            own[rng.randrange(len(own))] = f"x{rng.randrange(10_000)}"
        yield " ".join(own)


@pytest.mark.parametrize("block", [1000, 12])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    monkeypatch.setattr(nd, "PIVOTS", 4)
    rng = random.Random(5)
    texts = [t for n in (1, 2, 40, 5) for t in _copies(rng, n, 6)] + ["one", "ONE", "one two", "", None, " \n", "a b c d e"]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(table).collect()}
    assert found == _expected(docs, 5)


def test_one_document_of_each_group_stays_with_all_columns(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(3, text, "a"), (1, text, "b"), (1, text, "b"), (2, None, "c")], SCHEMA)
    assert sorted(map(tuple, nd.without_near_duplicates(docs).collect())) == [(1, text, "b"), (2, None, "c")]


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(None, texts[0], ""), (None, texts[1], ""), (None, texts[0], ""), (5, texts[2], ""), (5, texts[3], "")]
    left = nd.without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, texts[0]), (0, texts[1]), (5, texts[2]), (5, texts[3])]


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(3).permutation(200).tolist()
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501)], "a long, b long")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {i: 0 for i in range(200)} | {500: 500, 501: 500}


def test_signatures_rule_out_half_alike_texts_only():
    rng = np.random.default_rng(8)
    template = rng.integers(1, 1 << 63, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([template[:200 - new], rng.integers(1, 1 << 63, new, dtype=np.uint64)]))
            for new in [60] * 300 + [10] * 30]
    signatures = np.stack([nd._signature(s).astype(np.uint8) for s in sets])
    found = nd.links(sets, signatures, 80, np.arange(4))
    assert {i for pair in found for i in pair} == set(range(300, 330)) and len(found) == 29
