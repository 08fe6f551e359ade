"""Source mixes: every row once, and every source within one block of its target."""

from fractions import Fraction

import pytest

from orrery.llm.mixing import mix_sources, period_plan, period_shares, phases


@pytest.mark.parametrize("shares", [[1, 1, 1], [500, 499, 1], [7, 3, 90], [333, 333, 334], [1] * 10, [613, 11, 97, 279]])
def test_plan_stays_within_one_block(shares):
    slots, period = period_plan(shares), sum(shares)
    assert sorted(s for own in slots for s in own) == list(range(period))
    for own, share in zip(slots, shares):
        taken = 0
        for t in range(period):
            taken += t in own
            assert abs(taken - Fraction(share * (t + 1), period)) < 1


def test_shares_follow_weights():
    assert period_shares([1, 1, 2], 100) == [25, 25, 50]
    assert sum(period_shares([1e-9, 5, 0.1, 3], 1000)) == 1000
    with pytest.raises(ValueError):
        period_shares([1.0] * 11, 10)


def test_phases_cover_all_blocks():
    blocks = {"a": 1234, "b": 7, "c": 400, "": 1}
    rows = phases(blocks, {"a": 3, "b": 1, "c": 2.5}, 100)
    for source, n in blocks.items():
        own = sorted((r["first"], r["last"]) for r in rows if r["source"] == source)
        assert own[0][0] == 0 and own[-1][1] == n - 1
        assert all(x[1] + 1 == y[0] for x, y in zip(own, own[1:]))


def test_documents_alternate_by_weight(spark):
    rows = [(i, "abc"[min(2, i % 5)] if i % 97 else None, i) for i in range(3000)] + [(5, "a", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_position long")
    weights = {"a": 0.2, "b": 0.3, "c": 0.5}
    mixed = mix_sources(docs, weights, block_docs=4)
    assert mixed.columns == docs.columns
    found = mixed.orderBy("mix_position").collect()
    assert sorted((r["doc_id"], r["source"] or "") for r in found) == sorted((i, s or "") for i, s, _ in rows)
    assert len({r["mix_position"] for r in found}) == len(rows)
    # Up to where the first source runs out, no source is a block or more from its target.
    counts = dict.fromkeys(weights, 0)
    for n, r in enumerate(found[:1600], 1):
        counts[r["source"]] += 1
        if n % 4 == 0:
            assert all(abs(counts[s] - w * n) < 4.1 for s, w in weights.items())
    assert mix_sources(docs.limit(0)).count() == 0
