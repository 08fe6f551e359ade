"""The corpus pipeline on the documents of a small folder, and each stage on odd rows."""

import pytest

import corpus_pipeline
from orrery.llm.simhash import near_duplicates
from orrery.sources.tables import read_table


def test_stages_take_effect(spark, sf):
    docs = read_table(spark, sf, "documents")
    result = corpus_pipeline.run(spark, sf)
    assert result.columns == [*docs.columns, "mix_position"]
    rows = result.collect()
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert 0.4 * len(before) < len(rows) == len({r["doc_id"] for r in rows})
    assert len({r["mix_position"] for r in rows}) == len(rows)
    assert all(set(r["text"].split("\n")) <= set(before[r["doc_id"]].split("\n")) for r in rows)
    assert all(r["n_chars"] == len(r["text"]) for r in rows)
    lines = [x for r in rows for x in r["text"].split("\n") if len(x) >= 20]
    assert len(lines) == len(set(lines))
    items = [r["text"] for r in read_table(spark, sf, "benchmark").collect()]
    assert not any(i in r["text"] for r in rows for i in items)
    assert near_duplicates(result).where("doc_id != component_id").count() == 0


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_odd_rows_pass(spark, sf, stage):
    text = "A plain line that is long enough to be compared with others.\nAnd a second line, which also has some words."
    docs = spark.createDataFrame(
        [(1, text, None, None), (1, text, None, None), (2, None, "a", 0), (3, "", "a", 0), (None, text + " More.", "b", 1)],
        "doc_id long, text string, source string, n_chars long")
    found = stage(spark, docs, sf)
    assert found.columns[:4] == docs.columns and found.count() >= 1
    assert stage(spark, docs.limit(0), sf).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark, sf):
    one = "A plain line about the weather of last week, with rain in the north and sun in the south."
    two = "Quite another text: how to bake bread from flour, water, salt and a little yeast at home."
    docs = spark.createDataFrame([(1, one), (1, one), (2, one), (2, two), (None, two), (3, two), (4, None), (4, None)],
                                 "doc_id long, text string")
    found = corpus_pipeline.keep_one_near_duplicate(spark, docs, sf)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, one), (2, two), (4, None)]


def test_each_row_is_judged_by_its_own_text(spark, sf):
    item = max((r["text"] for r in read_table(spark, sf, "benchmark").collect()), key=len)
    clean = "A plain note about the harvest, written by hand and kept in a drawer since then."
    docs = spark.createDataFrame([(None, item, 1), (None, clean, 2), (7, f"Before it. {item}", 3), (7, clean, 4)],
                                 "doc_id long, text string, key long")
    found = corpus_pipeline.drop_benchmark_documents(spark, docs, sf)
    assert found.columns == docs.columns and sorted(r["key"] for r in found.collect()) == [2, 4]
