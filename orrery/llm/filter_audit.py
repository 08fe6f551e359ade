"""How document filters interact, for every order they could be applied in.

The sets of filters already applied form a lattice, and an order is a path through
it, one edge per filter. What a filter removes depends only on its edge, not on
the order of those before it, so documents are counted once per edge. The orders
that reach an edge's lower end, times those that leave its upper end, weight it in
the sum over all orders, the Shapley value; each order's steps read the same edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

BLANKS = r"[\x20\x09-\x0D]+"
MAX_FILTERS = 7


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """(state, filter, orders through the edge) for ``n`` filters; a state has a bit for each filter applied."""
    reaching, leaving = [0] * (1 << n), [0] * (1 << n)
    reaching[0] = leaving[-1] = 1
    for state in range(1 << n):
        for f in range(n):
            if not state >> f & 1:
                reaching[state | 1 << f] += reaching[state]
    for state in reversed(range(1 << n)):
        for f in range(n):
            if not state >> f & 1:
                leaving[state] += leaving[state | 1 << f]
    return [(state, f, reaching[state] * leaving[state | 1 << f])
            for state in range(1 << n) for f in range(n) if not state >> f & 1]


def _bits(conditions: list[Column]) -> Column:
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def document_failures(docs: DataFrame, part: str, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, part, failed) per row: bits 0 to 4 for the five rules below, in this order.

    Under 200 words; under half of the words distinct; over 2% capitals A-Z; any of
    ``#$%&*|``; the whole text equal to that of a smaller id. Words are parted by ASCII
    white space. Null texts and parts count as empty. Rows without an id are never copies,
    and rows that share the smallest id of a text aren't copies of each other. Equal texts are
    told by a 128-bit hash.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(value, BLANKS), lambda w: w != "")
    sizes = docs.select(
        F.col(ident).cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.md5(value)).alias("key"), F.length(value).alias("chars"),
        (F.length(value) - F.length(F.regexp_replace(value, "[A-Z]+", ""))).alias("capitals"),
        value.rlike(r"[#$%&*|]").alias("marked"), words.alias("words"))
    sizes = sizes.select("id", "part", "key", "chars", "capitals", "marked", F.size("words").cast("long").alias("n"),
                         F.size(F.array_distinct("words")).cast("long").alias("distinct"))
    rules = [F.col("n") < 200, 100 * F.col("distinct") < 50 * F.col("n"),
             100 * F.col("capitals").cast("long") > 2 * F.col("chars").cast("long"), F.col("marked")]
    rows = stored(sizes.select("id", "part", "key", _bits(rules).alias("failed")), "filter-failures")
    # Joined by text and id together, so that a text with very many copies is spread out.
    first = rows.where("id is not null").groupBy("key").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = (rows.where("id is not null").join(first, ["key", "id"], "left")
             .select("id", "part", (F.col("failed") + F.when(F.col("first"), 0).otherwise(1 << 4)).alias("failed")))
    return known.unionByName(rows.where("id is null").select("id", "part", "failed"))


def audit_orders(rows: DataFrame, names: str) -> DataFrame:
    """Effect of each filter at each step of every order, per part.

    ``rows`` has ``part``, ``failed`` (a bit per filter, the lowest for the first letter of
    ``names``) and the booleans ``good`` and ``toxic``, null counting as false. Returned per part, order and step: kept,
    removed, redundant (failing, but removed earlier), unique_fails (failing this filter only), good_lost,
    toxic_lost, and shapley, what the filter removes summed over all orders. An
    empty table gives no rows. Orders grow with the factorial of the filters, so at most ``MAX_FILTERS`` are taken.
    """
    if len(names) > MAX_FILTERS:
        raise ValueError(f"at most {MAX_FILTERS} filters can be audited at once")
    spark = rows.sparkSession
    marked = {name: F.sum(F.coalesce(F.col(name), F.lit(False)).cast("long")).alias(name) for name in ("good", "toxic")}
    counts = rows.groupBy("part", "failed").agg(F.count("*").alias("n"), *marked.values())

    edges = F.array(*[F.struct(F.lit(s).alias("state"), F.lit(1 << f).alias("filter"),
                               F.lit(w).cast("long").alias("orders")) for s, f, w in lattice_edges(len(names))])
    fails, gone = F.col("failed").bitwiseAND(F.col("e.filter")) != 0, F.col("failed").bitwiseAND(F.col("e.state")) != 0

    def total(condition: Column, column: str, name: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).alias(name)

    by_edge = (counts.withColumn("e", F.explode(edges)).groupBy("part", "e")
               .agg(total(~fails & ~gone, "n", "kept"), total(fails & ~gone, "n", "removed"),
                    total(fails & gone, "n", "redundant"),
                    total(F.col("failed") == F.col("e.filter"), "n", "unique_fails"),
                    total(fails & ~gone, "good", "good_lost"), total(fails & ~gone, "toxic", "toxic_lost"))
               .select("part", "e.*", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
               .withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(
                   Window.partitionBy("part", "filter"))))
    steps = [("".join(names[f] for f in order), i + 1, sum(1 << g for g in order[:i]), 1 << f)
             for order in permutations(range(len(names))) for i, f in enumerate(order)]
    steps = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return by_edge.join(F.broadcast(steps), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source", ident: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``audit_orders`` for the rules of ``document_failures``, named A to E, with losses told by ``labels``.

    ``labels`` has the id and ``quality`` and ``toxic`` (1 or 0). Of repeated labels
    the highest value counts. Documents without a label, or without an id, are neither good nor toxic.
    """
    rows = document_failures(docs, part, ident, text)
    known = (labels.where(F.col(ident).isNotNull()).groupBy(F.col(ident).cast("long").alias("id"))
             .agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")))
    marked = (rows.where("id is not null").join(known, "id", "left")
              .unionByName(rows.where("id is null"), allowMissingColumns=True))
    return audit_orders(marked, "ABCDE")
