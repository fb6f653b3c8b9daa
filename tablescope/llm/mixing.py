"""Mixing sources to target weights by repeating and thinning documents.

Sizes are summed per source, which fixes each source's target and with it how
often its documents are taken on average. A document is taken the whole part
of that rate, and once more if its hash falls below the fraction. Several
seeds are tried in the same pass over the sizes; each source uses the one that
brings it closest to its target, so small sources are met well, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.session import Scratch

SEEDS = 32


def word_count(text: str | Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, source: str, cycle: list[float]) -> DataFrame:
    """The distinct sources in order, null last, with the weights of `cycle` in turn."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in cycle)), (place % len(cycle) + 1).cast("int"))
    return sources.select(source).distinct().withColumn("weight", weight)


def targets(totals: DataFrame, share: float, most: float) -> DataFrame:
    """Add `target` to sources with `source_size` and `weight`.

    Together the targets make `share` times all sizes, in proportion to the
    weights, but none exceeds `most` times its source's size: what is above goes
    to the others by weight. Sources in the order of size per weight reach that
    limit one after another, so running sums give the level of the rest.
    """
    everything = Window.partitionBy()
    order = Window.orderBy("_full_at", F.col("weight").desc(), "source_size").rowsBetween(Window.unboundedPreceding, -1)
    total = F.lit(share) * F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum("_limit").over(order), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    limited = totals.withColumn("_limit", F.lit(float(most)) * F.col("source_size")).withColumn("_full_at", F.col("_limit") / F.col("weight"))
    levelled = limited.withColumn("_level", left / weights_left)
    open_level = F.when(F.col("_level") < F.col("_full_at"), F.struct("_full_at", F.col("weight") * -1, "source_size", "_level"))
    level = F.min(open_level).over(everything)["_level"]
    return levelled.withColumn("target", F.least("_limit", F.coalesce(F.col("weight") * level, F.col("_limit")))).drop("_limit", "_full_at", "_level")


def repetitions(sizes: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: `key`, `source`, `size`, `source_size`, `target`, `copies`.

    `sizes` has `key`, `source` and `size`; `weights` has a positive `weight` per
    source, null included. Sizes of 0 are allowed; such documents are taken like
    the others of their source, and a source of only those has the target 0.
    Rows with the same key are taken equally often. The result depends on the
    data alone, so reruns agree.
    """
    scratch = Scratch(sizes.sparkSession, "mixing")
    sizes = scratch.keep(sizes.select(F.col(key), F.col(source), F.col("size")), "sizes")
    totals = sizes.groupBy(source).agg(F.sum("size").alias("source_size"))
    weighted = totals.join(weights.withColumnRenamed(source, "_source"), F.col(source).eqNullSafe(F.col("_source"))).drop("_source")
    planned = scratch.keep(targets(weighted, share, most).withColumn("_rate", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))), "targets")
    planned = planned.withColumnRenamed(source, "_source")
    rated = sizes.join(planned, F.col(source).eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.floor("_rate")

    def copies(seed: int | Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed) if isinstance(seed, int) else seed), 11) / F.lit(float(2**53))
        return (whole + (chance < F.col("_rate") - whole).cast("long")).cast("long")

    taken = rated.groupBy(source).agg(
        F.first("target").alias("_target"), *(F.sum(copies(s) * F.col("size")).alias(f"_{s}") for s in range(SEEDS))
    )
    errors = F.array(*(F.struct(F.abs(F.col(f"_{s}") - F.col("_target")).alias("error"), F.lit(s).alias("seed")) for s in range(SEEDS)))
    seeds = scratch.keep(taken.select(F.col(source).alias("_source"), F.array_min(errors)["seed"].alias("_seed")), "seeds")
    return rated.join(seeds, F.col(source).eqNullSafe(F.col("_source"))).select(
        key, source, "size", "source_size", "target", copies(F.col("_seed")).alias("copies")
    )


def mix(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", share: float = 1.5, most: float = 2.0) -> DataFrame:
    """`docs` with each row repeated as often as the mix takes it; columns stay as they are.

    A key that occurs in several sources is taken from each as that source needs, and rows without a key like any other.
    """
    sizes = docs.select(key, source, word_count(text).alias("size"))
    taken = repetitions(sizes, weights, key, source, share, most).where("copies > 0").select(
        F.col(key).alias("_key"), F.col(source).alias("_of"), F.col("copies").alias("_copies")
    ).distinct()
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(source).eqNullSafe(F.col("_of"))
    repeated = docs.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*(F.col(f"`{c}`") for c in docs.columns))
