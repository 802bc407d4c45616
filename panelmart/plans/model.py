"""Predict whether a company ends acquired, closed or operating.

Features come from funding (log amount, rounds, whether any is recorded),
sector (after the market lookup), geography (country, and whether a state
is given), timing (first funding year, founding year, days from founding to
first funding) and whether a homepage is listed.  A multinomial logistic
regression is trained with Spark ML, so fitting and scoring are distributed
jobs over the whole table.

Rows go to training or held-out evaluation by a hash of their permalink:
copies of one company never straddle the split, and the split does not
depend on how the data is partitioned.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.functions import is_iso_date_text
from panelmart.plans.companies import sector_updated
from panelmart.sources.tables import read_table

OUTCOMES = ["operating", "acquired", "closed"]
HOLDOUT_SHARE = 0.2
NUMERIC = [
    "log_funding",
    "has_funding",
    "rounds",
    "funding_year",
    "founded_year_f",
    "gap_years",
    "has_gap",
    "has_state",
    "has_homepage",
]
CATEGORICAL = ["sector", "country"]


def outcome_features(companies: DataFrame, lookup: DataFrame) -> DataFrame:
    """One feature row per company row; ``outcome`` is the normalised status or NULL."""
    c = sector_updated(companies, lookup)
    status = F.lower(F.trim("status"))
    f = F.col("funding_total_usd")
    first = F.when(is_iso_date_text("first_funding_at"), F.to_date("first_funding_at", "yyyy-MM-dd"))
    founded = F.when(is_iso_date_text("founded_at"), F.to_date("founded_at", "yyyy-MM-dd"))
    gap = F.datediff(first, founded) / 365.25
    return c.select(
        "permalink",
        F.when(status.isin(OUTCOMES), status).alias("outcome"),
        F.log1p(F.when(f > 0, f).otherwise(0).cast("double")).alias("log_funding"),
        F.coalesce(f > 0, F.lit(False)).cast("double").alias("has_funding"),
        F.coalesce(F.col("funding_rounds"), F.lit(0)).cast("double").alias("rounds"),
        F.coalesce(F.year(first), F.lit(0)).cast("double").alias("funding_year"),
        F.coalesce(F.col("founded_year"), F.lit(0)).cast("double").alias("founded_year_f"),
        F.coalesce(gap, F.lit(0.0)).alias("gap_years"),
        gap.isNotNull().cast("double").alias("has_gap"),
        F.col("state_code").isNotNull().cast("double").alias("has_state"),
        F.col("homepage_url").isNotNull().cast("double").alias("has_homepage"),
        F.coalesce(F.col("gics_sector"), F.lit("(none)")).alias("sector"),
        F.coalesce(F.rtrim("country_code"), F.lit("(none)")).alias("country"),
    )


def is_holdout(col: str = "permalink"):
    """Deterministic held-out flag from a 64-bit hash of the key, mapped to [0, 1)."""
    u = (F.xxhash64(F.coalesce(F.col(col), F.lit(""))).cast("double") / F.lit(2.0**64)) + F.lit(0.5)
    return u < F.lit(HOLDOUT_SHARE)


def outcome_pipeline() -> Pipeline:
    stages = [StringIndexer(inputCol="outcome", outputCol="label", stringOrderType="frequencyDesc")]
    for c in CATEGORICAL:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=NUMERIC + [f"{c}_oh" for c in CATEGORICAL], outputCol="features"))
    stages.append(
        LogisticRegression(family="multinomial", maxIter=50, regParam=0.001, standardization=True, weightCol="weight")
    )
    return Pipeline(stages=stages)


def with_class_weights(train: DataFrame) -> DataFrame:
    """Weight each row by total / (classes × its class count), so every outcome weighs the same.

    Class counts are a three-row aggregate joined back by broadcast.
    """
    counts = train.groupBy("outcome").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    k = F.count(F.lit(1)).over(Window.partitionBy())
    weights = counts.select("outcome", (total / (k * F.col("_n"))).alias("weight"))
    return train.join(F.broadcast(weights), "outcome")


def fit_outcome_model(features: DataFrame) -> PipelineModel:
    train = features.where(F.col("outcome").isNotNull() & ~is_holdout())
    return outcome_pipeline().fit(with_class_weights(train))


METRICS_SCHEMA = T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType())])


def evaluate_outcome_model(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Held-out accuracy, weighted F1, the majority-class baseline and per-class recall."""
    spark = features.sparkSession
    test = features.where(F.col("outcome").isNotNull() & is_holdout())
    scored = model.transform(test).cache()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    counts = scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("hit")
    ).collect()
    total = sum(r["n"] for r in counts)
    labels = model.stages[0].labelsArray[0]
    rows = [
        ("train_rows", float(features.where(F.col("outcome").isNotNull() & ~is_holdout()).count())),
        ("test_rows", float(total)),
        ("accuracy", ev.evaluate(scored, {ev.metricName: "accuracy"})),
        ("weighted_f1", ev.evaluate(scored, {ev.metricName: "f1"})),
        ("majority_baseline_accuracy", max((r["n"] for r in counts), default=0) / total if total else None),
    ]
    recalls = []
    for r in sorted(counts, key=lambda r: r["label"]):
        recalls.append(r["hit"] / r["n"])
        rows.append((f"recall_{labels[int(r['label'])]}", r["hit"] / r["n"]))
    rows.append(("balanced_accuracy", sum(recalls) / len(recalls) if recalls else None))
    rows.append(("balanced_baseline", 1.0 / len(recalls) if recalls else None))
    scored.unpersist()
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def predict_outcomes(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted outcome for every company row (including rows with no usable status)."""
    labels = model.stages[0].labelsArray[0]
    scored = model.stages[1:]
    out = PipelineModel(scored).transform(features)
    names = F.array(*[F.lit(x) for x in labels])
    return out.select("permalink", "outcome", names[F.col("prediction").cast("int")].alias("predicted_outcome"))


def company_outcome_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = outcome_features(read_table(spark, data_dir, "companies"), read_table(spark, data_dir, "market_sectors"))
    feats = feats.cache()
    model = fit_outcome_model(feats)
    return evaluate_outcome_model(model, feats)
