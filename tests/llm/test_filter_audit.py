"""Filter orders against removing documents one filter after another."""

import random
from itertools import permutations

from orrery.llm.filter_audit import audit_filters, lattice_edges


def slow_audit(docs, labels):
    """(part, order, step) -> the seven counts, by applying every order to the documents themselves."""
    failed = {}
    for row, (ident, text, part) in enumerate(docs):
        text = text or ""
        words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
        copy = ident is not None and any(i is not None and i < ident and (t or "") == text for i, t, _ in docs)
        failed[row] = {n for n, f in zip("ABCDE", (
            len(words) < 200, 2 * len(set(words)) < len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), any(c in "#$%&*|" for c in text), copy)) if f}
    found = {}
    for part in {p or "" for _, _, p in docs}:
        own = [row for row, d in enumerate(docs) if (d[2] or "") == part]
        mark = lambda rows, i: sum(labels.get(docs[r][0], (0, 0))[i] == 1 for r in rows)
        sums = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out = [r for r in left if name in failed[r]]
                gone = [r for r in own if r not in left and name in failed[r]]
                left = [r for r in left if name not in failed[r]]
                sums[name] += len(out)
                found[part, "".join(order), step] = [len(left), len(out), len(gone), sum(
                    failed[r] == {name} for r in own), mark(out, 0), mark(out, 1)]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(sums[order[step - 1]])
    return {k: tuple(v) for k, v in found.items()}


def test_every_order_matches_removal_by_hand(spark):
    rng = random.Random(8)
    kinds = [lambda: " ".join(rng.choices("abcdefgh", k=rng.choice([199, 200, 210]))),
             lambda: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(220)),
             lambda: "\n".join(f"W{i}" for i in range(200)), lambda: "cost 5 $ ", lambda: None, lambda: ""]
    texts = [rng.choice(kinds)() for _ in range(60)]
    texts += rng.choices(texts, k=40)
    docs = [(i, t, rng.choice(["x", "y", None, ""])) for i, t in enumerate(texts)]
    docs += [docs[3], docs[70], (None, texts[0], "x"), (None, "", "y")]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 100, 2)}
    found = audit_filters(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, source string, failed string"),
        spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (1, None, None)],
                              "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == slow_audit(docs, labels)
    assert len(found) == 3 * 600


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_edges_carry_every_order_once_per_filter():
    for n, orders in ((1, 1), (3, 6), (5, 120)):
        for f in range(n):
            assert sum(w for _, g, w in lattice_edges(n) if g == f) == orders
