"""From raw documents to training shards, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmart.llm import decontamination, jaccard, mixing, sharding, toxicity
from panelmart.llm.lineage import use_shared_folder
from panelmart.session import new_run_dir
from panelmart.sources.tables import read_table

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labels calls toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose word shingles are similar."""
    return jaccard.keep_first_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents so that each source has its share of the words."""
    return mixing.expand_copies(mixing.sample_mix(docs, keep=docs.columns))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` there, in place of columns of these names."""
    placed = sharding.assign_shards(docs, SHARDS, keep=[c for c in docs.columns if c not in ("shard", "slot")])
    return placed.select("doc.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``.

    Each stage's result is written to a new folder in the shared one and read
    again by the next, so a lost executor never sets back more than one stage.
    """
    use_shared_folder(spark)
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
