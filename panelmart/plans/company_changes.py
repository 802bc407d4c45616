"""What changed between two company exports, and a funding summary kept current from such changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.plans.companies import crisis_funding, funded_in_crisis, labelled_summary, status_is
from panelmart.schemas import COMPANY_NAMES
from panelmart.sources.staging import Staging


def export_changes(old: DataFrame, new: DataFrame, key: str = "permalink", columns: list[str] = COMPANY_NAMES) -> DataFrame:
    """Every distinct row that the exports hold in different numbers of copies, with the difference (``copies_change``).

    ``change_type`` is ``added`` if the old export has no row with that
    ``key``, ``removed`` if the new one has none, else ``changed``.  NULLs are
    equal to each other, also as keys.  Copies are summed up before they
    move, so rows without changes cost no more than one per task.
    """
    rows = old.select(*columns, F.lit(-1).alias("_copies")).unionByName(new.select(*columns, F.lit(1).alias("_copies")))
    changed = rows.groupBy(*columns).agg(F.sum("_copies").alias("copies_change")).where("copies_change <> 0")
    held = rows.groupBy(F.col(key).alias("_key")).agg(F.min("_copies").alias("_first"), F.max("_copies").alias("_last"))
    kind = F.when(F.col("_first") > 0, "added").when(F.col("_last") < 0, "removed").otherwise("changed")
    joined = changed.join(held, F.col(key).eqNullSafe(F.col("_key")))
    return joined.select(*columns, kind.alias("change_type"), "copies_change")


def apply_changes(old: DataFrame, changes: DataFrame, columns: list[str] = COMPANY_NAMES) -> DataFrame:
    """The export that ``changes`` turn the ``old`` one into, repeated rows included."""
    rows = old.select(*columns, F.lit(1).cast("long").alias("copies_change")).unionByName(changes.select(*columns, "copies_change"))
    copies = rows.groupBy(*columns).agg(F.sum("copies_change").cast("int").alias("_copies")).where("_copies > 0")
    return copies.select(*columns, F.explode(F.sequence(F.lit(1), "_copies"))).drop("col")


# -- the funding summary, kept current -----------------------------------------------

COUNTS = "funding_counts"
SUMMARY = "funding_summary"
GROUP = ["gics_sector", "first_funding_year", "funding_total_usd"]
MEASURES = ["companies", "rounds", "with_rounds", "still_operating", "acquired", "closed"]
# Deltas tolerated before the stored counts are folded into one snapshot again.
COMPACT_AFTER = 16


def funding_counts(companies: DataFrame, lookup: DataFrame, events: DataFrame) -> DataFrame:
    """What crisis-year companies add to the summary, per sector, year and amount of funding.

    Rows with a ``copies_change`` count so many times, and are taken back
    where it is negative.  Counts per amount can be taken back like sums, and
    the largest and smallest amount left are then known too.
    """
    if "copies_change" not in companies.columns:
        companies = companies.withColumn("copies_change", F.lit(1).cast("long"))
    rows = funded_in_crisis(crisis_funding(companies, lookup, events, keep=("copies_change",)))
    n, rounds = F.col("copies_change"), F.col("funding_rounds")
    return rows.groupBy(*GROUP).agg(
        F.sum(n).alias("companies"),
        F.coalesce(F.sum(n * rounds), F.lit(0)).alias("rounds"),
        F.coalesce(F.sum(F.when(rounds.isNotNull(), n)), F.lit(0)).alias("with_rounds"),
        *[
            F.coalesce(F.sum(F.when(status_is(label), n)), F.lit(0)).alias(name)
            for label, name in (("operating", "still_operating"), ("acquired", "acquired"), ("closed", "closed"))
        ],
    )


def folded(counts: DataFrame) -> DataFrame:
    """Counts of several deliveries as one, without the groups that lost all companies."""
    return counts.groupBy(*GROUP).agg(*[F.sum(m).alias(m) for m in MEASURES]).where(reduce(lambda a, b: a | b, [F.col(m) != 0 for m in MEASURES]))


def summary_of_counts(counts: DataFrame) -> DataFrame:
    """The funding summary, from counts instead of companies."""
    n, usd = F.sum("companies"), F.sum(F.col("companies") * F.col("funding_total_usd"))
    return labelled_summary(
        folded(counts),
        [
            n.alias("company_count"),
            usd.alias("total_funding_usd"),
            F.call_function("div", usd, n).alias("avg_funding_usd"),
            F.max("funding_total_usd").alias("max_funding_usd"),
            F.min("funding_total_usd").alias("min_funding_usd"),
            F.try_divide(F.sum("rounds").cast("double"), F.sum("with_rounds")).alias("avg_funding_rounds"),
            *[F.sum(m).alias(m) for m in MEASURES[3:]],
        ],
    )


def take_up(staging: Staging, delivery: str, companies: DataFrame, lookup: DataFrame, events: DataFrame) -> DataFrame:
    """Bring the stored summary up to date with a whole first export, or with the changes to it; returns it.

    Only the given rows and the stored counts are read.  ``delivery`` names
    the rows, so an update that was interrupted can be run again: what was taken up
    counts once.  Changes may come in any order and be split over several deliveries.
    """
    known = staging.exists(COUNTS)
    if not known or staging.read(COUNTS).where(F.col("delivery") == delivery).isEmpty():
        # One row without counts names the delivery, even if it holds no funding.
        name = staging.spark.createDataFrame([(delivery,)], "delivery string")
        counts = funding_counts(companies, lookup, events).unionByName(name, allowMissingColumns=True)
        staging.append(COUNTS, counts) if known else staging.write(COUNTS, counts)
    if staging.deltas(COUNTS) >= COMPACT_AFTER:
        stored = staging.read(COUNTS)
        names = stored.where(F.col("delivery").isNotNull()).select("delivery")
        staging.write(COUNTS, folded(stored).unionByName(names, allowMissingColumns=True))
    staging.write(SUMMARY, summary_of_counts(staging.read(COUNTS)))
    return staging.read(SUMMARY)
