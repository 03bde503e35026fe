import random

import pytest

from claimflow.llm import sharding

SCHEMA = "doc_id long, text string, shard string"


def test_differencing_of_a_known_case():
    shards = sharding.difference([8, 7, 6, 5, 4], 2)
    assert abs(sum(size * (1 if shard else -1) for size, shard in zip([8, 7, 6, 5, 4], shards))) == 2
    assert sharding.difference([], 3) == []


@pytest.mark.parametrize("bundles", [1024, 4])
def test_shards_are_even_and_copies_stay_together(spark, monkeypatch, bundles):
    """The texts are made up: many short ones, copies, one that holds a fifth of all bytes, and none."""
    monkeypatch.setattr(sharding, "BUNDLES", bundles)
    rng = random.Random(3)
    texts = ["é" * rng.randrange(1, 200) + str(i) for i in range(3000)] + ["copy " * 20] * 300 + [None, "", None, "x" * 150_000]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i % 3000, text, "clash") for i, text in enumerate(texts)], SCHEMA).repartition(7)
    found = sharding.shard_documents(docs, shards=4).collect()
    assert found[0].asDict().keys() == {"doc_id", "text", "size", "shard", "slot"}
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((i % 3000, text or "") for i, text in enumerate(texts))
    assert all(r.size == len((r.text or "").encode()) + 1 for r in found)
    assert len({(r.text or "", r.shard) for r in found}) == len({t or "" for t in texts})
    sums = []
    for shard in range(4):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        sums.append(sum(r.size for r in own))
    assert max(sums) - min(sums) <= sum(sums) / 4 / bundles


def test_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
