"""Mixing sources to target weights by Pfair scheduling.

Each source's documents form blocks. Block j of a source with share w is
released at slot floor(j / w) and due by slot ceil((j + 1) / w); taking the
released block with the earliest deadline keeps every source within one block
of its target at all times. Shares are whole numbers of slots per period, so one
period is planned and repeated. When a source runs out, the others share its
slots in proportion, and the next phase begins. No document is dropped or repeated.

Only weights and row counts per source are planned on the driver; documents
find their slot by joins and windows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK_DOCS = 16
PERIOD = 1000
BUCKET_ROWS = 4_000


def period_shares(weights: list[float], period: int = PERIOD) -> list[int]:
    """Whole slots per period nearest to the weights (largest remainder), at least one each."""
    if len(weights) > period:
        raise ValueError(f"{len(weights)} sources need a period of as many slots at least")
    total, free = sum(weights), period - len(weights)
    exact = [max(0.0, w / total * period - 1) for w in weights]
    exact = [x * free / (sum(exact) or 1) for x in exact]
    shares = [int(x) for x in exact]
    for i in sorted(range(len(exact)), key=lambda i: (shares[i] - exact[i], i))[:free - sum(shares)]:
        shares[i] += 1
    return [1 + s for s in shares]


def period_plan(shares: list[int]) -> list[list[int]]:
    """Slots of each source's blocks within one period, earliest deadline first."""
    period = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    for slot in range(period):
        ready = [(-(-(len(s) + 1) * period // n), i) for i, (s, n) in enumerate(zip(slots, shares))
                 if len(s) < n and len(s) * period // n <= slot]
        slots[min(ready)[1]].append(slot)
    return slots


def phases(blocks: dict[str, int], weights: dict[str, float], period: int = PERIOD) -> list[dict]:
    """Where each source's blocks go, phase by phase, until every source has run out.

    A phase gives a source's first and last block in it, the slot the phase
    starts at, and the slots its blocks take in each period. Sources without a
    positive weight come last, in equal shares.
    """
    left, done, start, rows = dict(blocks), dict.fromkeys(blocks, 0), 0, []
    while any(left.values()):
        active = sorted(s for s, n in left.items() if n)
        given = {s: weights.get(s) or 0.0 for s in active}
        if any(w > 0 for w in given.values()):
            active = [s for s in active if given[s] > 0]
        else:
            given = dict.fromkeys(active, 1.0)
        shares = period_shares([given[s] for s in active], period)
        rounds = min(-(-left[s] // n) for s, n in zip(active, shares))
        for source, n, slots in zip(active, shares, period_plan(shares)):
            taken = min(left[source], rounds * n)
            rows.append({"source": source, "first": done[source], "last": done[source] + taken - 1, "start": start,
                         "slots": slots})
            done[source] += taken
            left[source] -= taken
        start += rounds * period
    return rows


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, ident: str = "doc_id",
                source: str = "source", power: float = 0.5, block_docs: int = BLOCK_DOCS,
                period: int = PERIOD) -> DataFrame:
    """Add ``mix_position``: sorted by it, sources alternate at their target weights.

    ``weights`` maps a source to its target share. Without it the target is the
    source's row count to the power ``power``, which lifts small sources and
    holds back large ones. Positions are distinct but may have gaps. Rows
    without a source count as source "". Rows that share an id each get a
    position; nulls in other columns don't matter. An existing
    ``mix_position`` is replaced, and an empty table stays empty.
    """
    columns = [c for c in docs.columns if c != "mix_position"]
    rows = docs.select(*columns, F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"))
    counts = {r["_source"]: r["n"] for r in rows.groupBy("_source").agg(F.count("*").alias("n")).collect()}
    if weights is None:
        weights = {s: n ** power for s, n in counts.items()}
    plan = json.dumps(phases({s: -(-n // block_docs) for s, n in counts.items()}, weights, period))
    schema = "array<struct<source string, first bigint, last bigint, start bigint, slots array<int>>>"
    plan = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(plan), schema)))
    plan = plan.select(*(F.col(c).alias(f"_plan_{c}") for c in plan.columns))

    # A document's place in its source: rows of earlier buckets, then its row in its own bucket.
    buckets = max(1, -(-sum(counts.values()) // BUCKET_ROWS))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(ident), F.lit(buckets)))
    before = (rows.groupBy("_source", "_bucket").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(W.partitionBy("_source").orderBy("_bucket")) - F.col("_n"))
              .drop("_n"))
    place = F.row_number().over(W.partitionBy("_source", "_bucket").orderBy(ident)) - 1 + F.col("_before")
    placed = (rows.join(before, ["_source", "_bucket"]).withColumn("_place", place)
              .withColumn("_block", F.floor(F.col("_place") / block_docs)))

    # The plan has one row for each source and phase: at most the square of the number of sources, which is
    # limited by the period.
    nth = F.col("_block") - F.col("_plan_first")
    share = F.size("_plan_slots")
    slot = (F.col("_plan_start") + F.floor(nth / share) * period
            + F.element_at("_plan_slots", (nth % share + 1).cast("int")))
    return (placed.join(F.broadcast(plan), (F.col("_source") == F.col("_plan_source"))
                        & F.col("_block").between(F.col("_plan_first"), F.col("_plan_last")))
            .select(*[placed[c] for c in columns],
                    (slot * block_docs + F.col("_place") % block_docs).cast("long").alias("mix_position")))
