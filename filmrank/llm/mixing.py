"""Mixing text sources to target weights by repeating documents.

Everything is DataFrame expressions.  Texts never move: sizes are summed per
source and hash bucket, and a few numbers per source are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmrank.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Weights by rank of the source, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: All words of the mix against all words there are, and the most a source may repeat.
SHARE, MOST = 1.5, 2.0
#: Hash values among which a source's draw is placed.
BUCKETS = 4096
#: Sources up to which their rates are broadcast.
FEW = 50_000


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has mix_source and source_size.  Sources in code point order, null
    last, get the weights in turn.  They share ``share`` times all words by
    weight, but none gets more than ``most`` times its own; the excess goes to
    the others by weight.  So there is one level for which every target is the
    lesser of level * weight and the source's limit.  Sources are taken in the
    order in which a rising level reaches their limits: those before the level
    get their limit, the others share the rest.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(Window.orderBy(F.col("mix_source").asc_nulls_last())) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("mix_source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (ranked.withColumns({"level": level, "place": F.row_number().over(by_limit)})
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place", "level"))).over(everything)["level"])
            .select("mix_source", "source_size", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target")))


def draw_limits(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole copies per source, and the hash bucket below which a document is taken once more.

    The share of buckets is the fraction of the rate, moved to where the words
    drawn come nearest to what is to be drawn.  ``sizes`` has mix_source,
    mix_bucket and bucket_size.
    """
    rates = targets.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))).withColumn("whole", F.floor("rate"))
    part = Window.partitionBy("mix_source").orderBy("mix_bucket")
    drawn = (sizes.withColumnRenamed("mix_source", "bucket_source").join(rates, F.col("bucket_source").eqNullSafe(F.col("mix_source")))
             .withColumn("off", F.sum("bucket_size").over(part) - (F.col("rate") - F.col("whole")) * F.col("source_size")))
    nearest = F.min(F.struct(F.abs("off").alias("off"), (F.col("mix_bucket") + 1).alias("below")))
    return (drawn.groupBy("mix_source", "source_size", "target", "rate", "whole").agg(nearest.alias("nearest"))
            .select("mix_source", F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"), "whole",
                    F.when(F.col("nearest.off") < (F.col("rate") - F.col("whole")) * F.col("source_size"), F.col("nearest.below")).otherwise(0).alias("below")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST,
                seed: int = 17, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How often the mix takes each document.

    Each source has a rate, its target over its size.  A document is taken
    floor(rate) times, and once more if its hash falls below the rate's fraction
    (see :func:`draw_limits`).  Reruns agree, whatever the partitioning.

    Returns the columns of ``docs`` and mix_size, mix_source_size, mix_target and
    mix_copies.  Null texts have no words.  A null source is a source, the last.
    A source without words has target 0 and is not taken.  Equal rows are drawn
    alike; copies of a text under other ids are not.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col)), F.lit(BUCKETS))
    sized = docs.withColumns({"mix_size": word_count(F.col(text_col)), "mix_bucket": bucket})
    sizes = materialize(sized.groupBy(F.col(source_col).alias("mix_source"), "mix_bucket").agg(F.sum("mix_size").alias("bucket_size")))
    totals = sizes.groupBy("mix_source").agg(F.sum("bucket_size").alias("source_size"))
    limits = materialize(draw_limits(sizes, source_targets(totals, weights, share, most)))
    if limits.count() <= FEW:
        limits = F.broadcast(limits)
    copies = F.when(F.col("mix_source_size") > 0, F.col("whole") + (F.col("mix_bucket") < F.col("below")).cast("int")).otherwise(0).cast("int")
    return (sized.join(limits, sized[source_col].eqNullSafe(limits.mix_source))
            .withColumn("mix_copies", copies).drop("mix_source", "mix_bucket", "whole", "below"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes, without the mix_ columns."""
    copies = F.explode(F.sequence(F.lit(1), F.col("mix_copies")))
    return (mixed.where("mix_copies > 0").withColumn("mix_copy", copies)
            .drop("mix_size", "mix_source_size", "mix_target", "mix_copies", "mix_copy"))
