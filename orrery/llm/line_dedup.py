"""Repeated and nearly repeated lines across documents, by a segment-partition edit join.

A line within k edits of another leaves at least one of that line's k + 1
segments whole. Every distinct line is indexed by its segments, and looked up by
the pieces where a segment of an equally long or slightly shorter line could lie.
Pairs that meet and agree in length and letter counts are verified by a banded
edit distance whose band fits one machine word. All of it is column expressions.

A line may differ from its copy by one edit for every ``CHARS_PER_EDIT`` characters,
up to ``MAX_EDITS``: "2019" is no copy of "2020". Exact copies are found for lines of
any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

MAX_EDITS = 2
CHARS_PER_EDIT = 10
# Letters whose counts are compared, the first before texts are at hand: an edit changes two
# counts by one at most, and one that changes the length only one count.
LETTERS = "enaitrhdoslucbgm"
MORE_LETTERS = LETTERS + "pvfqjzx"
MARKS = 1 << 20
BLANKS = " \t\r\f\v"
FORM_LENGTHS = 1 << 14


def _let(value: Column, body) -> Column:
    """Value of ``body`` for an expression that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def banded_distance(a: Column, b: Column, edits: int = MAX_EDITS) -> Column:
    """Edit distance of two strings whose lengths differ by ``edits`` at most and are larger than it.

    Exact up to ``edits``, and larger than that otherwise. One number holds a
    bit for each of the 2 ``edits`` + 1 diagonals of the band; a step per
    character of ``b`` moves the band down by one and updates all of them at once.
    """
    width = 2 * edits + 1
    every, top = (1 << width) - 1, 1 << (width - 1)
    rows, columns = F.split(a, ""), F.split(b, "")

    def step(state: Column, i: Column, rows: Column, columns: Column, turn: Column) -> Column:
        c = F.get(columns, i)
        same = sum((F.when(F.get(rows, i - edits + d) == c, 1 << d).otherwise(0) for d in range(width)), F.lit(0))
        vp, vn = state["vp"], state["vn"]

        def after(zero: Column) -> Column:
            def moved(up: Column) -> Column:
                down, low = zero.bitwiseAND(vp), F.shiftright(zero, 1)
                last = F.call_function("shiftright", F.lit(top), F.greatest(i - turn + 1, F.lit(0)))
                change = (F.when(i < turn, F.when(zero.bitwiseAND(top) == 0, 1).otherwise(0))
                          .when(up.bitwiseAND(last) != 0, 1).when(down.bitwiseAND(last) != 0, -1).otherwise(0))
                return F.struct(down.bitwiseOR(F.lit(every) - low.bitwiseOR(up)).alias("vp"),
                                low.bitwiseAND(up).alias("vn"), (state["distance"] + change).alias("distance"))

            return _let(vn.bitwiseOR(F.lit(every) - zero.bitwiseOR(vp)), moved)

        return _let(same, lambda x: _let(
            (x.bitwiseAND(vp) + vp).bitwiseXOR(vp).bitwiseOR(x).bitwiseOR(vn).bitwiseAND(every), after))

    start = F.struct(F.lit(every - (1 << edits) + 1).alias("vp"), F.lit(0).alias("vn"), F.lit(edits).alias("distance"))
    # From turn on the last row is followed, not the lowest diagonal.
    return _let(F.struct(rows.alias("a"), columns.alias("b"), (F.length(a) - edits).alias("turn")), lambda t: F.aggregate(
        F.sequence(F.lit(0), F.size(t["b"]) - 1), start, lambda s, i: step(s, i, t["a"], t["b"], t["turn"]),
        lambda s: s["distance"]))


def allowed_edits(length: Column, edits: int = MAX_EDITS) -> Column:
    """Edits by which a line may differ from a copy of this length or longer."""
    return F.least(F.lit(edits), F.floor(length / CHARS_PER_EDIT).cast("int"))


def _cuts(length: Column, edits: int) -> list[Column]:
    """Starts of segments 0, 1, ... of a line of that length, and its end; segments it has no edits for are empty."""
    parts = F.greatest(allowed_edits(length, edits) + 1, F.lit(1))
    return [F.lit(0), *(F.least(F.floor(length * n / parts).cast("int"), length) for n in range(1, edits + 1)), length]


def _piece(line: Column, n: int, cuts: list[Column], move: int = 0) -> Column:
    """Hash of the piece where segment ``n`` of a line with these cuts may lie; null for an empty one after the second."""
    piece = F.xxhash64(F.lit(n), cuts[-1], line.substr(cuts[n] + (1 + move), cuts[n + 1] - cuts[n]))
    return piece if n < 2 else F.when(cuts[n] < cuts[-1], piece)


def index_keys(line: Column, cuts: list[list[Column]]) -> list[Column]:
    """Hashes of a line's own segments; ``cuts[s]`` are those of a line that is ``s`` characters shorter."""
    return [_piece(line, n, cuts[0]) for n in range(len(cuts))]


def probe_keys(line: Column, cuts: list[list[Column]]) -> list[Column]:
    """Hashes of all pieces that can be a whole segment of an equally long or slightly shorter line."""
    edits = len(cuts) - 1
    return [_piece(line, n, cuts[shorter], move)
            for shorter in range(edits + 1) for n in range(edits + 1)
            for move in range(max(-n, shorter - (edits - n)), min(n, shorter + (edits - n)) + 1)]


def _count(line: Column, letter: str) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter)))


def _form(line: Column) -> Column:
    """Length and letter counts of a line, packed into one number of 3 bits for each letter."""
    packed = (F.length(line) % FORM_LENGTHS).cast("long")
    for letter in LETTERS:
        packed = F.shiftleft(packed, 3) + _count(line, letter) % 8
    return packed


def _alike(a: Column, b: Column, edits: int) -> Column:
    """Whether two forms allow ``edits`` edits; ``b`` belongs to the line that isn't shorter."""
    # Counts and lengths are kept as remainders, whose distance around the circle is never the larger one.
    apart = F.lit(0)
    for i in range(len(LETTERS)):
        gap = F.abs(F.shiftright(a, 3 * i).bitwiseAND(7) - F.shiftright(b, 3 * i).bitwiseAND(7))
        apart = apart + F.least(gap, 8 - gap)
    bits = 3 * len(LETTERS)
    longer = F.pmod(F.shiftright(b, bits) - F.shiftright(a, bits), F.lit(FORM_LENGTHS))
    return (longer <= edits) & (apart <= 2 * edits - longer)


def _lines(docs: DataFrame, ident: str, text: str) -> DataFrame:
    """(doc, n, line, line_id) of every line that isn't blank."""
    return (docs.select(F.xxhash64(ident, text).alias("doc"), F.posexplode(F.split(text, "\n")).alias("n", "line"))
            .where(F.ltrim("line", F.lit(BLANKS)) != "").withColumn("line_id", F.xxhash64("line")))


def distinct_lines(docs: DataFrame, ident: str = "doc_id", text: str = "text", edits: int = MAX_EDITS) -> DataFrame:
    """One row per distinct line: line_id, the document that keeps it, its count, form and keys.

    Lines too short for an edit aren't ``comparable``: only their exact copies are found.
    """
    # Lengths and cuts are columns of their own, or else each key would work them out anew.
    sized = _lines(docs, ident, text).withColumn("size", F.length("line"))
    cuts = {f"cut{s}_{n}": c for s in range(edits + 1) for n, c in enumerate(_cuts(F.col("size") - s, edits))}
    sized = sized.select("*", *(c.alias(name) for name, c in cuts.items()))
    line, cuts = F.col("line"), [[F.col(f"cut{s}_{n}") for n in range(edits + 2)] for s in range(edits + 1)]
    keys = {f"i{i}": k for i, k in enumerate(index_keys(line, cuts))}
    keys |= {f"p{i}": k for i, k in enumerate(probe_keys(line, cuts))}
    comparable = allowed_edits(F.col("size"), edits) > 0
    return (sized.select("line_id", "doc", _form(line).alias("form"), comparable.alias("comparable"),
                         *(k.alias(n) for n, k in keys.items()))
            .groupBy("line_id").agg(F.min("doc").alias("doc"), F.count("*").alias("copies"),
                                    *(F.first(n).alias(n) for n in ("form", "comparable", *keys))))


def near_lines(docs: DataFrame, lines: DataFrame, ident: str = "doc_id", text: str = "text",
               edits: int = MAX_EDITS) -> DataFrame:
    """(line_id, other_id, edits): pairs of different lines within the edits they allow, the one to keep first."""
    def exploded(kind: str, name: str) -> DataFrame:
        keys = F.array(*(c for c in lines.columns if c[0] == kind and c[1:].isdigit()))
        return lines.where("comparable").select(F.explode(F.array_distinct(F.array_compact(keys))).alias("key"),
                                                F.col("line_id").alias(name), F.col("form").alias(f"{name}_form"))

    # Lines of one length would meet both ways.
    size = lambda c: F.shiftright(c, 3 * len(LETTERS))
    one_way = (F.col("a") < F.col("b")) | (size("a_form") != size("b_form"))
    met = (exploded("i", "a").join(exploded("p", "b"), "key")
           .where(_alike(F.col("a_form"), F.col("b_form"), edits) & one_way)
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    met = stored(met, "line-pairs")

    # Texts of the lines that met. Marks are few, so most other lines go before anything is shuffled.
    wanted = met.select(F.col("a").alias("line_id")).union(met.select("b")).distinct().join(lines.select("line_id", "doc"),
                                                                                       "line_id")
    marks = wanted.select(F.pmod("line_id", F.lit(MARKS)).cast("int").alias("mark")).distinct()
    texts = (_lines(docs, ident, text).withColumn("mark", F.pmod("line_id", F.lit(MARKS)).cast("int"))
             .join(F.broadcast(marks), "mark").join(wanted, ["line_id", "doc"])
             .select("line_id", "doc", "line").dropDuplicates(["line_id"]))
    one, two = (texts.select(*(F.col(c).alias(f"{c}_{side}") for c in texts.columns)) for side in "ab")
    apart = sum((F.abs(_count(F.col("line_a"), x) - _count(F.col("line_b"), x)) for x in MORE_LETTERS), F.lit(0))
    pairs = (met.join(one, F.col("a") == F.col("line_id_a")).join(two, F.col("b") == F.col("line_id_b"))
             .withColumn("longer", F.abs(F.length("line_a") - F.length("line_b")))
             .withColumn("most", allowed_edits(F.least(F.length("line_a"), F.length("line_b")), edits))
             .where((F.col("longer") <= F.col("most")) & (apart <= 2 * F.col("most") - F.col("longer"))))
    # Few bytes that mean much work, so they go to a fixed number of tasks.
    pairs = pairs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Stored before it is filtered, or else the distance would be worked out twice.
    pairs = stored(pairs.select("a", "b", "doc_a", "doc_b", "most", banded_distance(F.col("line_a"), F.col("line_b"), edits)
                                .alias("edits")), "line-distances")
    first = F.struct("doc_a", "a") < F.struct("doc_b", "b")
    return (pairs.where("edits <= most")
            .select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("line_id"),
                    F.when(first, F.col("b")).otherwise(F.col("a")).alias("other_id"), "edits"))


def lines_near_a_kept_one(near: DataFrame) -> DataFrame:
    """(line_id) of the lines to drop, so that each has a near line that stays and no two that stay are near.

    ``near`` holds pairs (line_id, other_id), the line that comes first in front. A line that
    no open pair has as its second stays, which settles its partners; that is repeated
    until no pair is open. The order is a hash, so few rounds are needed.
    """
    open_pairs = stored(near.select("line_id", "other_id"), "open-line-pairs")
    dropped = open_pairs.select("line_id").limit(0)
    while not open_pairs.isEmpty():
        seconds = open_pairs.select(F.col("other_id").alias("line_id")).distinct()
        gone = stored(open_pairs.join(seconds, "line_id", "left_anti")
                      .select(F.col("other_id").alias("line_id")).distinct(), "near-lines")
        dropped = dropped.union(gone)
        open_pairs = stored(open_pairs.join(gone, "line_id", "left_anti")
                            .join(gone.select(F.col("line_id").alias("other_id")), "other_id", "left_anti")
                            .select("line_id", "other_id"), "open-line-pairs")
    return dropped


def repeated_lines(docs: DataFrame, ident: str = "doc_id", text: str = "text", edits: int = MAX_EDITS) -> DataFrame:
    """(doc, repeated, near): numbers of the lines that another place keeps, for documents with any.

    Of equal lines one stays, in the document that comes first. A line that is near
    another by ``allowed_edits`` goes only if that one stays; ``near`` counts
    the lines that go for this reason. ``doc`` is the hash of a row's id and text: it settles
    the order, so no source is favoured, and rows alike in both count as one
    document. Blank lines are left alone. Null and empty texts have no lines. Lines
    are told apart by a 64-bit hash.
    """
    lines = stored(distinct_lines(docs, ident, text, edits), "lines")
    near = lines_near_a_kept_one(near_lines(docs, lines, ident, text, edits)).withColumn("near", F.lit(True))
    repeats = stored(lines.select("line_id", F.col("doc").alias("keeper"), "copies").join(near, "line_id", "left")
                     .where("copies > 1 or near"), "repeated-lines")
    kept_here = F.col("near").isNull() & (F.col("doc") == F.col("keeper"))
    # Grouped by document only: a very common line is then free to spread over several tasks of the join.
    found = (_lines(docs, ident, text).select("doc", "n", "line_id").join(repeats, "line_id").groupBy("doc")
             .agg(F.collect_set(F.when(~kept_here, F.col("n"))).alias("gone"),
                  F.array_sort(F.collect_set(F.when(kept_here, F.struct("line_id", "n")))).alias("own"),
                  F.count_distinct(F.when(F.col("near"), F.col("n"))).alias("near")))
    # Of a line that this document keeps, all places but the first go.
    again = F.filter("own", lambda x, i: (i > 0) & (F.get("own", i - 1)["line_id"] == x["line_id"]))
    repeated = F.array_sort(F.concat("gone", F.transform(again, lambda x: x["n"])))
    return found.select("doc", repeated.alias("repeated"), "near").where(F.size("repeated") > 0)


def drop_repeated_lines(docs: DataFrame, ident: str = "doc_id", text: str = "text",
                        edits: int = MAX_EDITS) -> DataFrame:
    """The documents without the lines that ``repeated_lines`` finds; all rows and columns stay."""
    found = repeated_lines(docs, ident, text, edits)
    # Rows travel as one column, so that no name of theirs can clash.
    rows = docs.select(F.xxhash64(ident, text).alias("doc"),
                       F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    value = F.col("row")[text]
    left = F.array_join(F.filter(F.split(value, "\n"), lambda line, n: ~F.array_contains("repeated", n)), "\n")
    joined = rows.join(found.select("doc", "repeated"), "doc", "left")
    changed = F.when(F.col("repeated").isNull(), value).otherwise(left)
    return joined.select(*(changed.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
