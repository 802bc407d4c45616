"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.llm.lineage import keep_result
from panelmart.llm.words import token_count
from panelmart.sources.tables import read_table

# Documents of a source are sampled in bands of similar size, each split into this many parts.
PARTS = 512
# Stretches whose texts have more than one part in this many of their source's tokens are sampled one by one.
LARGE = 500


def source_targets(sizes: DataFrame, weights: Sequence[int], most_copies: float) -> DataFrame:
    """What each source should give to the mix, from one row (source_key, source_size) per source.

    Sources in key order take ``weights`` in turn and share the total size by
    weight.  A target stops at ``most_copies`` times its source's size, and the
    excess goes to the others by weight until none is above.  With w the
    weights, that sets every target to min(cap, level * w), where the level is
    the greatest of the shares that result from capping the sources with the
    lowest cap per weight first.
    """
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = weighed.withColumn("share", (total - capped) / open_weight)
    level = F.max("share").over(Window.partitionBy())
    return levels.select("source_key", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def stretch_rates(stretches: DataFrame, targets: DataFrame, most_copies: float, seed: int) -> DataFrame:
    """What the rows of each stretch expect, as (source_key, stretch, source_size, target, before, rate).

    ``rate`` is the number of copies that each row expects, ``before`` the sum
    of what all earlier rows of the source expect, plus the random offset.

    A stretch is large if its texts have more than 1/LARGE of the source's
    tokens on average, so a source has fewer than LARGE of them.  They are gone
    through one by one, from long to short texts; each expects what is then left
    of the target, divided by the tokens not yet passed.  All others share one rate.
    """
    most = F.lit(float(most_copies))

    def share(left: Column, size: Column) -> Column:
        return F.when(size > 0, F.least(F.greatest(left / size, F.lit(0.0)), most)).otherwise(F.lit(0.0))

    def step(state: Column, stretch: Column) -> Column:
        rate = share(state["left"], state["size"])
        after = state["reached"] + rate * stretch["rows"]
        taken = (F.floor(after) - F.floor(state["reached"])) * stretch["words"] / stretch["rows"]
        passed = F.struct(stretch["stretch"].alias("stretch"), state["reached"].alias("before"), rate.alias("rate"))
        return F.struct(
            (state["left"] - taken).alias("left"), (state["size"] - stretch["words"]).alias("size"),
            after.alias("reached"), F.concat(state["passed"], F.array(passed)).alias("passed"),
        )

    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    start = F.struct(
        F.col("target").alias("left"), F.col("source_size").cast("double").alias("size"), offset.alias("reached"),
        F.array().cast("array<struct<stretch: bigint, before: double, rate: double>>").alias("passed"),
    )
    known = ["source_key", "source_size", "target"]
    sized = stretches.join(targets, "source_key").withColumn("large", F.col("words") * LARGE > F.col("source_size") * F.col("rows"))
    large = F.when(F.col("large"), F.struct("stretch", "words", "rows"))
    sources = sized.groupBy(*known).agg(F.sort_array(F.collect_list(large), asc=False).alias("longest"))
    sources = keep_result(sources.select(*known, F.aggregate("longest", start, step).alias("end")))
    first = sources.select(*known, F.explode("end.passed").alias("p")).select(*known, "p.*")

    earlier = Window.partitionBy("source_key").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    others = sized.where(~F.col("large")).select("source_key", "stretch", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows"))
    others = others.join(sources, "source_key").withColumn("rate", share(F.col("end.left"), F.col("end.size")))
    others = others.withColumn("before", F.col("end.reached") + F.col("rows") * F.col("rate"))
    return first.unionByName(others.select(*known, "stretch", "before", "rate"))


def sample_mix(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    weights: Sequence[int] = (1, 2, 3),
    most_copies: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """How many copies of every row the mix takes, as (doc, size, source_size, target, copies).

    ``doc`` is a struct of the columns named in ``keep``.  A row's size is its
    text's number of white-space separated tokens.  Within a source each row
    expects target / source_size copies; these expectations are summed along
    the source's rows, a random offset is added, and a row is taken once for
    every whole number its sum passes.  Rows run in order of size, so that
    every stretch of similar sizes is sampled in proportion.  Very long texts
    come first, and what they take too much or too little changes what later
    rows expect (see ``stretch_rates``), so the taken tokens stay near the target.

    Sources are ordered by code point, null last; rows without a source form a
    source of their own.  Null and empty texts have size 0.  Repeated rows are
    sampled one by one.  The offset depends on the seed and the source alone,
    so reruns agree.  An empty table gives an empty result.

    Rows are counted per source, size band and part first, so a source with a
    third of all rows is spread over many tasks.
    """
    rows = docs.select(
        F.struct(*keep).alias("doc"),
        F.col("doc_id").alias("_id"),
        F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1")).alias("source_key"),
        token_count(F.col("text")).alias("size"),
    )
    band = F.floor(F.log(F.col("size") + F.lit(1)) * 8)
    rows = rows.withColumn("stretch", band * PARTS + F.pmod(F.xxhash64("_id"), F.lit(PARTS)))
    stretches = rows.groupBy("source_key", "stretch").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    stretches = keep_result(stretches)
    sources = stretches.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    begins = stretch_rates(stretches, source_targets(sources, weights, most_copies), most_copies, seed)

    within = F.row_number().over(Window.partitionBy("source_key", "stretch").orderBy("size", "_id")) - 1
    placed = rows.join(begins, ["source_key", "stretch"]).withColumn("within", within)
    reached, after = (F.col("before") + F.col("rate") * (F.col("within") + i) for i in (0, 1))
    copies = F.least(F.floor(after) - F.floor(reached), F.ceil(F.lit(float(most_copies)))).cast("int")
    return placed.select("doc", "size", "source_size", "target", copies.alias("copies"))


def expand_copies(mix: DataFrame) -> DataFrame:
    """The mixed corpus itself: each row of ``sample_mix`` as often as it was taken."""
    taken = mix.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("doc.*")


def source_mix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes into a mix whose sources weigh 1, 2, 3 in turn."""
    mix = sample_mix(read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
