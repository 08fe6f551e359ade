"""Benchmark passages planted in documents, whole and edited."""

import random

from orrery.llm.decontamination import Items, find_benchmark_passages


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlué", k=rng.randrange(2, 9))) for _ in range(n))


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        kind = rng.randrange(3)
        if kind == 0:
            chars[at] = "x"
        elif kind == 1:
            del chars[at]
        else:
            chars.insert(at, "q")
    return "".join(chars)


def test_finds_edited_passages_and_their_place():
    rng = random.Random(8)
    items = [(i, prose(rng, rng.randrange(12, 60))) for i in range(40)]
    index = Items(items)
    for ident, text in items:
        before, after = prose(rng, rng.randrange(0, 50)), prose(rng, 30)
        passage = edited(rng, text, len(text) // 25)
        (found,) = index.find(f"{before}\n{passage.upper()} {after}")
        item, start, end, edits = found
        assert item == ident and edits <= len(text) // 25
        assert abs(start - len(before) - 1) <= 3 and abs(end - len(before) - 1 - len(passage)) <= 3
    assert not any(index.find(prose(rng, 400)) for _ in range(30))


def test_passages_cut_off_at_the_ends_of_a_text():
    text = prose(random.Random(3), 60)
    index = Items([(1, text)])
    for cut in (2, len(text) // 4, len(text) // 2):
        assert bool(index.find(text[cut:])) == bool(index.find(text[:-cut])) == (cut == 2)


def test_table_form_and_odd_rows(spark):
    rng = random.Random(9)
    a, b = prose(rng, 20), prose(rng, 25)
    docs = spark.createDataFrame([(1, a), (2, None), (3, ""), (4, f"{b} {b}"), (5, f"{a} {b}"), (5, a), (6, prose(rng, 90))],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, a), (8, b), (9, None), (10, "short"), (None, a)], "item_id long, text string")
    found = sorted(tuple(r) for r in find_benchmark_passages(docs, bench, slice_chars=10).collect())
    at = len(b) + 1
    assert found == [(1, 7, 0, len(a), 0), (4, 8, 0, len(b), 0), (4, 8, at, at + len(b), 0), (5, 7, 0, len(a), 0),
                     (5, 7, 0, len(a), 0), (5, 8, len(a) + 1, len(a) + 1 + len(b), 0)]
    assert find_benchmark_passages(docs, bench.limit(0)).count() == 0
    assert find_benchmark_passages(docs.limit(0), bench).count() == 0
