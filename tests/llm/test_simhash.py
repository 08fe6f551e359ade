"""Fingerprints and near-duplicate groups against brute force."""

import random

import xxhash

from orrery.llm.groups import connected_components
from orrery.llm.simhash import fingerprint, near_duplicates


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    """Smallest reachable id by repeated passes over all pairs."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def texts():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgÉé", k=5)) for _ in range(300)]
    found = [None, "", " \n", "One", "one  TWO", " one two\u0085x three"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randrange(60, 200))
        found.append(" ".join(words))
        for _ in range(3):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "changed"
            found.append("  ".join(copy).upper() if rng.random() < 0.5 and "é" not in "".join(copy) else " ".join(copy))
    return found


def test_fingerprint_matches_definition():
    for text in texts():
        assert fingerprint(text) == slow_fingerprint(text)


def test_groups_match_brute_force(spark):
    rows = list(enumerate(texts(), start=10))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bits string")
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    marks = {i: slow_fingerprint(t) for i, t in rows}
    expected = components(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 3)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{m:016x}" for i, m in marks.items()}


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert near_duplicates(docs.limit(0)).count() == 0
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicates(docs).collect()) == [
        (0, 1), (1, 1), (1, 1)]


def test_components_of_chain_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 60)] + [(70, 70), (71, 72), (72, 71)]
    found = {r["id"]: r["component_id"] for r in
             connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 5 for i in range(5, 60)}, 71: 71, 72: 71}
