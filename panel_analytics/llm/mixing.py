"""Mix sources to target weights: capped water-filling, then seeded repetition of documents.

A source's share of the mix follows its weight, but never asks for more than ``max_epochs``
passes over its words. What a capped source cannot take is shared among the others by weight,
until none is above its cap. Documents of a source are then repeated whole, and the
fractional rest is filled with documents in a seeded random order. Where that rest ends inside
a document, the plan counts the part that meets the target; the mix itself holds whole documents.

Everything is DataFrame code. Only sums per source and per bucket of the random order are
shuffled, so a source holding most documents costs no more than the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics.llm.storage import persist

WORD = r"[^\x20\x09-\x0D]+"
# Buckets of the random order; only one bucket per source is ever looked at row by row.
_BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], ratio: float,
                   max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size), one per source.

    With sources ordered by cap / weight, the water level is the highest of the levels got by
    capping the first k sources and sharing the rest by weight; a source takes its weight times
    that level, or its cap if that is lower. NULL is a source of its own, in the last place.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    every = Window.partitionBy()
    listed = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    listed = listed.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    earlier = (Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    left = (F.sum("source_size").over(every) * F.lit(float(ratio))
            - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
    sharing = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = listed.withColumn("level", F.greatest(left, F.lit(0.0)) / sharing)
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(every))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), ratio: float = 1.5,
                max_epochs: float = 2.0, seed: int = 7, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Return ``docs`` with size, source_size, target (words) and taken (words the mix takes).

    ``weights`` repeat over the sources in code-point order and share ``ratio`` times all
    words. ``taken`` is a whole multiple of ``size`` but for the document in which a source's
    target ends. Texts that are NULL or without words have size and taken 0. Equal rows get
    equal shares. Input columns that are named like a result column are replaced. An empty
    table gives an empty result.
    """
    made = ("size", "source_size", "target", "taken")
    docs = docs.select(*[c for c in docs.columns if c not in made or c in (id_col, text_col, source_col)])
    order = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"), F.col(text_col))
    keys = {"_source": F.col(source_col).cast("string"), "_order": order,
            "_size": word_count(F.col(text_col))}
    rows = persist(docs.select(*[c.alias(n) for n, c in keys.items()]), "mix-sizes")
    bucket = F.shiftright("_order", 64 - _BUCKET_BITS)

    buckets = persist(rows.groupBy(F.col("_source").alias("source"), bucket.alias("bucket"))
                      .agg(F.sum("_size").alias("held")), "mix-buckets")
    targets = persist(source_targets(
        buckets.groupBy("source").agg(F.sum("held").alias("source_size")),
        weights, ratio, max_epochs), "mix-targets")
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("passes", passes).withColumn(
        "rest", F.round(F.col("target") - passes * F.col("source_size")).cast("bigint"))

    def ends(held: DataFrame, step: str, rest: str) -> DataFrame:
        """Of each source, the step at which the running sum reaches ``rest``."""
        upto = Window.partitionBy("source").orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
        held = held.withColumn("before", F.sum("held").over(upto) - F.col("held"))
        return held.where((F.col("before") < F.col(rest)) & (F.col(rest) <= F.col("before") + F.col("held")))

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    joined = buckets.join(targets, same(buckets, targets)).select(buckets["*"], "rest")
    last = persist(ends(joined, "bucket", "rest").select(
        "source", "bucket", (F.col("rest") - F.col("before")).alias("more")), "mix-last-buckets")
    edge = (rows.join(last, rows["_source"].eqNullSafe(last["source"]) & (bucket == last["bucket"]))
            .groupBy("source", "more", F.col("_order").alias("last_order")).agg(F.sum("_size").alias("held")))
    edge = ends(edge, "last_order", "more").select(
        "source", "last_order", ((F.col("more") - F.col("before")) / F.col("held")).alias("part"))
    plan = persist(targets.join(edge, same(targets, edge), "left").select(
        targets["source"].alias("_key"), "source_size", "target", "passes", "last_order", "part"), "mix-plan")

    keyed = docs.withColumns(keys)
    extra = (F.when(F.col("_order") < F.col("last_order"), F.col("_size"))
             .when(F.col("_order") == F.col("last_order"), F.round(F.col("_size") * F.col("part")))
             .otherwise(0))
    return keyed.join(plan, keyed["_source"].eqNullSafe(plan["_key"])).select(
        *[keyed[c] for c in docs.columns], F.col("_size").alias("size"), "source_size", "target",
        (F.col("_size") * F.col("passes") + extra).cast("bigint").alias("taken"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per repetition of a document, each of them whole.

    The document in which a source's target ends is repeated once more if the mix takes at least half
    of it, so a source misses its target by half a document at most. Documents of which nothing is
    taken, such as those without words, are dropped.
    """
    times = F.when(F.col("taken") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(0)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).drop("_copy")
