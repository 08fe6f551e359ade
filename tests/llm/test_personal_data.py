"""Spans of personal data. All addresses, numbers and secrets are made up for the tests."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orrery.llm.personal_data import find_personal_data, fixed_spans, luhn, reliabilities, span_text
from orrery.llm.queries import document_personal_data

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(["a", "é", "@", "b.c", ".", "-", " ", "+", "1", "25", "4111 1111", "1111", "(", ")", "_", "0",
                                 "300", "\n", "a@b.c", "+1 (2) 555-0100", "10.0.0.1", "%"]), max_size=25).map("".join))
def test_fixed_spans_match_their_patterns(text):
    assert fixed_spans(text) == plain_spans(text)


def test_reliabilities_follow_agreement():
    votes = np.array([[2, 2, 2], [2, 2, 0], [0, 0, 0], [0, 0, 2]])
    private = reliabilities(votes, np.array([50.0, 10, 80, 10]))
    assert (private[:2] > 0.9).all() and (private[2:] < 0.1).all()


def test_table_form(spark):
    rows = [(1, "Write to é.ann@mail.example.org or +1 (555) 010-0199, from 10.1.2.3."), (2, None), (3, ""),
            (4, "card 4111 1111 1111 1111"), (4, "card 4111 1111 1111 1111"), (None, "10.1.2.3")]
    rows += [(10 + i, f'the password={i:04x}9b3e55d0aa1{i:03x}f said Version {i % 7}.0, section {i}') for i in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fixed int")
    found = find_personal_data(docs).select("doc_id", span_text("fixed").alias("a"), span_text("further").alias("b"))
    spans = {r["doc_id"]: (r["a"], r["b"]) for r in found.collect()}
    assert found.count() == len(rows)
    assert spans[1][0] == "email:10:31,phone:35:52,ip:59:67"
    assert (spans[2], spans[3]) == (("", ""), ("", ""))
    assert spans[4][0] == "card:5:24" and spans[None][0] == "ip:0:8"
    assert all(re.fullmatch(r"secret:13:\d+", spans[10 + i][1]) for i in range(60))
    assert find_personal_data(docs.limit(0)).count() == 0


def test_counts_by_kind(spark, tmp_path):
    texts = ["10.0.0.1 and 10.0.0.2, card 4111 1111 1111 1111", "+1 (555) 010-0199", "ann@mail.example.org, 10.0.0.1", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_personal_data(spark, str(tmp_path)).orderBy("doc_id")
    counts = [tuple(r) for r in found.select("n_email", "n_ip", "n_card", "n_phone").collect()]
    assert counts == [(0, 2, 1, 0), (0, 0, 0, 1), (1, 1, 0, 0), (0, 0, 0, 0)]
