"""Repeated and nearly repeated lines against a comparison of all lines."""

import random

from pyspark.sql import functions as F

from orrery.llm.line_dedup import banded_distance, distinct_lines, drop_repeated_lines, near_lines, repeated_lines


def edited(rng, line, edits):
    chars = list(line)
    for _ in range(edits):
        at, kind = rng.randrange(len(chars)), rng.randrange(3)
        if kind == 0:
            chars[at] = rng.choice("abé")
        elif kind == 1:
            del chars[at]
        else:
            chars.insert(at, rng.choice("abé"))
    return "".join(chars)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_distance_is_exact_within_the_limit(spark):
    rng = random.Random(1)
    rows = [(a, edited(rng, a, rng.randrange(6))) for a in
            ("".join(rng.choices("abcé", k=rng.randrange(8, 40))) for _ in range(1500))]
    pairs = spark.createDataFrame(rows, "a string, b string")
    for edits in (1, 2, 3):
        found = pairs.where(F.abs(F.length("a") - F.length("b")) <= edits).select(
            banded_distance(F.col("a"), F.col("b"), edits).alias("band"), F.levenshtein("a", "b").alias("full"))
        assert found.where(f"least(band, full) <= {edits} and band != full").count() == 0
        assert found.where(f"full <= {edits}").count() > 100


def near(a, b):
    """Whether two lines are copies of each other: one edit for every ten characters of the shorter, two at most."""
    most = min(2, min(len(a), len(b)) // 10)
    return abs(len(a) - len(b)) <= most and 0 < distance(a, b) <= most


def documents():
    rng = random.Random(2)
    lines = ["".join(rng.choices("abcdefé ", k=rng.randrange(21, 60))) for _ in range(60)]
    return lines, [(i, "\n".join(edited(rng, rng.choice(lines), rng.choice([0, 0, 1, 2, 3, 5]))
                                 for _ in range(rng.randrange(1, 9)))) for i in range(80)]


def test_near_pairs_match_full_comparison(spark):
    _, rows = documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = {r["h"]: r["line"] for r in docs.select(F.explode(F.split("text", "\n")).alias("line")).select(
        "line", F.xxhash64("line").alias("h")).collect()}
    lines = sorted(ids.values())
    expected = {(a, b): d for n, b in enumerate(lines) for a in lines[:n]
                if near(a, b) and (d := distance(a, b))}
    found = {tuple(sorted((ids[r["line_id"]], ids[r["other_id"]]))): r["edits"]
             for r in near_lines(docs, distinct_lines(docs)).collect()}
    assert found == expected and len(found) > 50


def test_every_line_stays_once(spark):
    _, rows = documents()
    rows += [(90, None), (91, ""), (92, "short\nshort"), (93, rows[0][1]), (None, rows[1][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, doc string")
    left = drop_repeated_lines(docs)
    assert left.columns == docs.columns and left.count() == len(rows)
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    assert (texts[90], texts[91], texts[92]) == (None, "", "short")
    kept = [x for t in texts.values() if t for x in t.split("\n")]
    before = {x for _, t in rows if t for x in t.split("\n") if x}
    assert len(kept) == len(set(kept))
    # Each line that went is a copy of one that stayed, and no two lines that stayed are copies.
    assert all(any(near(x, y) for y in kept) for x in before - set(kept))
    assert not any(near(x, y) for i, x in enumerate(kept) for y in kept[:i])
    assert repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_only_as_exact_copies(spark):
    own = ["2019", "2020", "The.", "To.", "Mon", "Sun", "cat", "car", "card", "cargo", "yes", "no"]
    texts = [*own, "Share.\n\nOK\n7", "OK\n\nShare.\n ", "cat\n8\n ", "A line of its own."]
    left = drop_repeated_lines(spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                                     "doc_id long, text string, _repeated string, repeated string"))
    lines = [x for r in left.collect() for x in r["text"].split("\n")]
    assert sorted(x for x in lines if x.strip()) == sorted([*own, "Share.", "OK", "7", "8", "A line of its own."])
    assert lines.count(" ") == 2


def test_a_line_goes_only_for_one_that_stays(spark):
    # Each line is a copy of its neighbours, but not of those further on.
    base = "abcdefghijklmnopqrstuvwxyz"
    chain = [base[:i].upper() + base[i:] for i in range(0, 26, 2)]
    left = drop_repeated_lines(spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string"))
    kept = [r["text"] for r in left.collect() if r["text"]]
    assert all(x in kept or any(near(x, y) for y in kept) for x in chain)
    assert not any(near(x, y) for x in kept for y in kept)


def test_near_pairs_of_short_lines_match_full_comparison(spark):
    rng = random.Random(5)
    lines = {"".join(rng.choices("ab", k=rng.randrange(7, 24))) for _ in range(400)}
    lines = sorted(lines | {edited(rng, x, 1) for x in lines})
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    ids = {r["h"]: r["text"] for r in docs.select("text", F.xxhash64("text").alias("h")).collect()}
    found = {tuple(sorted((ids[r["line_id"]], ids[r["other_id"]])))
             for r in near_lines(docs, distinct_lines(docs)).collect()}
    assert found == {(a, b) for n, b in enumerate(lines) for a in lines[:n] if near(a, b)} and len(found) > 50
