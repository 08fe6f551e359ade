"""Token counts spliced from chunks against encoding each text at once."""

import os
import random

import pytest
from tokenizers import Tokenizer

from orrery.llm.token_counts import PieceCounts, count_spliced, count_tokens

PIECES = ["hello", " ", "  ", "\n", "\n\n", "don't", "'s", "1234", "é", "日本語", "<|endoftext|>", "<|endof", "text|>", "!!",
          "a" * 90, " " * 70, "\t", "\u2003", "\x1c", "\x85", "😀"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(2)
    return ["".join(rng.choices(PIECES, k=rng.randrange(150))) for _ in range(300)] + ["x" * 5000, " " * 3000, ""]


@pytest.mark.parametrize("chunk, overlap", [(40, 1), (64, 16), (500, 40)])
def test_chunks_give_the_count_of_the_whole(path, chunk, overlap):
    whole = Tokenizer.from_file(path)
    for text in texts():
        assert count_spliced(whole, text, chunk, overlap) == len(whole.encode(text, add_special_tokens=False)), text


def test_pieces_give_the_count_of_the_whole(path):
    whole = Tokenizer.from_file(path)
    count = PieceCounts(whole)
    for text in texts():
        assert count(text) == len(whole.encode(text, add_special_tokens=False)), text


def test_rows_keep_nulls_repeats_and_clashing_columns(spark, path):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, "one two", "x"), (7, None, "x"), (7, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    whole = Tokenizer.from_file(path)
    expected = sorted((i if i is not None else -1, len((t or "").encode()), len(whole.encode(t or "").ids))
                      for i, t, _ in rows)
    found = count_tokens(docs, path, chunk=300, overlap=20).collect()
    assert sorted((r[0] if r[0] is not None else -1, r[1], r[2]) for r in found) == expected
    assert count_tokens(docs.limit(0), path).count() == 0
