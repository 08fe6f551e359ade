"""Token counts under a given tokenizer, with bounded memory for texts of any length.

Long texts are encoded in overlapping chunks. Where both chunks of an overlap
begin a word at the same place, the rest of the text splits alike from there on,
whatever came before: the counts are spliced at that place. An overlap without
such a place, as inside one endless word, is widened until it has one.

Shorter texts are cut where white space follows anything else, which always begins a
word too, and each distinct piece is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import ship_package

CHUNK = 1 << 16
OVERLAP = 1 << 8
REMEMBERED = 1 << 19

# Unicode's white space.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")


def _word_starts(tokenizer: Tokenizer, text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Where each word of a text begins, the number of tokens before it, and the number of all tokens."""
    found = tokenizer.encode(text, add_special_tokens=False)
    words = np.array(found.word_ids, dtype=np.int64)
    first = np.flatnonzero(np.diff(words, prepend=-1))
    return np.array([a for a, _ in found.offsets], dtype=np.int64)[first], first, len(words)


def count_spliced(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of a text, encoded in chunks that overlap by ``overlap`` characters or more.

    The last characters of a chunk prove nothing: a special token may be cut off there, and white
    space is split by what follows it.
    """
    unsure = 2 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    total, known, begin, end = 0, 0, 0, chunk
    starts, before, size = _word_starts(tokenizer, text[:end])
    while end < len(text):
        width = overlap + unsure
        while True:
            # The place that the last splice proved is common to both sides at the latest.
            at = max(end - width, known)
            later, later_before, later_size = _word_starts(tokenizer, text[at:end + chunk])
            own = starts + begin
            common = np.intersect1d(own[(own >= known) & (own <= end - unsure)], later + at)
            if len(common) or at == known:
                break
            width *= 2
        place = int(common[0]) if len(common) else known
        total += int(before[np.searchsorted(own, place)] - before[np.searchsorted(own, known)]) if place > known else 0
        known, begin, end = place, at, end + chunk
        starts, before, size = later, later_before, later_size
    at = np.searchsorted(starts + begin, known)
    return total + size - (int(before[at]) if len(before) else 0)


class PieceCounts:
    """Tokens of texts that are cut before white space, with a bounded memory of the pieces met."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, int] = {}
        added = tokenizer.get_added_tokens_decoder().values()
        self.cut = PIECES.findall if not any(t.lstrip or t.rstrip or re.search(f"[{BLANK}]", t.content) for t in added) \
            else lambda text: [text]

    def __call__(self, text: str) -> int:
        pieces = self.cut(text)
        new = [p for p in set(pieces) if p not in self.known]
        if new:
            if len(self.known) > REMEMBERED:
                self.known, new = {}, list(set(pieces))
            found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.known.update(zip(new, map(len, found)))
        return sum(map(self.known.__getitem__, pieces))


def count_tokens(docs: DataFrame, tokenizer: str, ident: str = "doc_id", text: str = "text", chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """(id, n_bytes, n_tokens) for every row: UTF-8 bytes of its whole text and tokens without added ones.

    ``tokenizer`` is the path of a JSON file of the tokenizers library, which the Spark
    driver reads. Its words must be split by what follows their beginning, as
    byte-level pair encodings do. Special tokens spelled out in a text count as
    the library reads them, as one token. Null and empty texts have none. Texts longer
    than ``chunk`` characters are counted piece by piece, with the same result. Rows
    with a null or repeated id keep their row; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        encoder = Tokenizer.from_str(definition.value)
        pieces = PieceCounts(encoder)
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(2))
            counts = [count_spliced(encoder, t, chunk, overlap) if len(t) > chunk else pieces(t) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, type=pa.int64())],
                                             [ident, "n_bytes", "n_tokens"])

    return docs.select(F.col(ident).cast("long").alias(ident),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("_bytes"),
                       F.col(text).alias("_text")).mapInArrow(run, f"`{ident}` long, n_bytes long, n_tokens long")
