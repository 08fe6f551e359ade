"""Periodic runs against trying every period at every word."""

import random

import numpy as np

from orrery.llm.periodic_runs import find_runs, periodic_runs


def slow_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            if j > i and size >= max(6, 4 * q) and not any(
                    all(words[x] == words[x + p] for x in range(i, i + size - p)) for p in range(1, q)):
                found.append((i, size, q))
            i = max(j, i + 1)
    return sorted(found)


def slow_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def repeating_texts(count):
    """Random words, most with a stretch that repeats to the end, now and then with a flaw."""
    rng = random.Random(3)
    for _ in range(count):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 60]))) for _ in range(rng.randrange(420))]
        if words and rng.random() < 0.8:
            start, period = rng.randrange(len(words)), rng.randrange(1, 70)
            for i in range(start, len(words)):
                words[i] = words[start + (i - start) % period] if rng.random() < 0.999 else "flaw"
        yield words


def test_runs_match_brute_force():
    for words in repeating_texts(250):
        codes = np.unique(np.array(words, dtype=str), return_inverse=True)[1]
        assert find_runs([codes, codes[:50]]) == [slow_runs(words), slow_runs(words[:50])]


def test_rows_keep_nulls_repeats_and_clashing_columns(spark):
    rows = [(i, " \n".join(w)) for i, w in enumerate(repeating_texts(60))]
    rows += [(None, "a " * 9), (3, None), (3, None), (4, " \t "), (5, "é É " * 4 + "  x")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    expected = []
    for ident, text in rows:
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = slow_runs(words)
        expected.append((ident if ident is not None else -1, runs, slow_collapse(words, runs)))
    found = [(r[0] if r[0] is not None else -1, [tuple(x) for x in r[1]], r[2]) for r in periodic_runs(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert periodic_runs(docs.limit(0)).count() == 0
