"""Sectors to enter in the market lookup for markets that it lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.functions.parsing import WHITE_SPACE
from panelmart.plans.companies import UNMAPPED_MARKETS_SQL, unmapped_markets
from panelmart.sources.tables import read_table


def plain(text: Column) -> Column:
    """Lower case, without outer white space, and with one space for each inner run of it."""
    return F.btrim(F.regexp_replace(F.lower(text), f"[{WHITE_SPACE}]+", " "), F.lit(" "))


def alike_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Pairs (text, key, distance) whose edit distance is at most a quarter of the longer one's characters.

    For such a pair the distance is at most a third of the key's length.  So
    if the key is cut into one piece more than that, an edit can't have
    touched them all: one piece stands in the text, near its own place.  Pairs that
    share such a piece come from an equi-join, and only those are compared.
    """
    pieces = keys.select("key", F.char_length("key").alias("_n")).withColumn("_most", F.floor(F.col("_n") / 3).cast("int"))
    cut = """transform(sequence(0, _most), i -> struct(
        int(i * _n div (_most + 1)) AS place, substring(key, int(i * _n div (_most + 1)) + 1, int((i + 1) * _n div (_most + 1) - i * _n div (_most + 1))) AS piece))"""
    pieces = pieces.select("key", "_n", "_most", F.inline(F.expr(cut)))
    # Pieces have one to three characters; only an empty key has an empty one.
    parts = """flatten(transform(sequence(0, greatest(char_length(text) - 1, 0)), i -> transform(
        sequence(1, 3), n -> struct(i AS at, substring(text, i + 1, n) AS piece))))"""
    parts = texts.select("text", F.inline(F.array_distinct(F.expr(parts))))
    near = (F.abs(F.col("at") - F.col("place")) <= F.col("_most")) & (F.abs(F.char_length("text") - F.col("_n")) <= F.col("_most"))
    pairs = parts.join(pieces, "piece").where(near).select("text", "key").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("text", "key"))
    return pairs.where(4 * F.col("distance") <= F.greatest(F.char_length("text"), F.char_length("key")))


def suggested_sectors(companies: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per unmapped market and sector that something speaks for: how near a lookup market is, and how many rows agree.

    ``distance`` is the least edit distance to one of the sector's lookup
    markets that are spelled alike, NULL if none is.  ``category_rows`` counts
    the market's company rows that list one of the sector's markets among
    their categories, once per row.
    """
    known = lookup.where(F.col("market").isNotNull() & F.col("gics_sector").isNotNull())
    known = known.select(plain(F.col("market")).alias("key"), "gics_sector").distinct()
    markets = unmapped_markets(companies, lookup).select("market", plain(F.col("market")).alias("text"))
    spelled = markets.join(alike_texts(markets.select("text").distinct(), known.select("key").distinct()), "text").join(known, "key")
    spelled = spelled.select("market", "gics_sector", "distance", F.lit(0).cast("long").alias("category_rows"))
    # Rows with the same market and categories say the same, so they are counted first.
    listed = companies.groupBy(F.trim("market").alias("market"), "category_list").agg(F.count(F.lit(1)).alias("category_rows"))
    listed = listed.join(markets.select("market"), "market", "left_semi")
    parts = F.transform(F.filter(F.split("category_list", r"\|"), lambda p: p != ""), plain)
    listed = listed.withColumn("key", F.explode(F.array_distinct(parts))).join(known, "key")
    listed = listed.select("market", "category_list", "gics_sector", "category_rows").distinct()
    listed = listed.select("market", "gics_sector", F.lit(None).cast("int").alias("distance"), "category_rows")
    both = spelled.unionByName(listed).groupBy("market", "gics_sector")
    return both.agg(F.min("distance").alias("distance"), F.sum("category_rows").alias("category_rows"))


def suggested_sectors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggested_sectors(read_table(spark, data_dir, "companies"), read_table(spark, data_dir, "market_sectors"))


def _plain_sql(x: str) -> str:
    return f"trim(regexp_replace(lower({x}), '[ \\t\\n\\x0b\\f\\r]+', ' ', 'g'))"


# Reference SQL (DuckDB dialect), for texts of one byte per character; tests compare the plan above with it.
SUGGESTED_SECTORS_SQL = f"""WITH u AS ({UNMAPPED_MARKETS_SQL}),
k AS (SELECT DISTINCT {_plain_sql('market')} AS key, gics_sector FROM market_sectors WHERE market IS NOT NULL AND gics_sector IS NOT NULL),
near AS (
    SELECT u.market, k.gics_sector, min(levenshtein({_plain_sql('u.market')}, k.key)) AS distance
    FROM u JOIN k ON 4 * levenshtein({_plain_sql('u.market')}, k.key) <= greatest(length({_plain_sql('u.market')}), length(k.key))
    GROUP BY ALL
),
said AS (
    SELECT u.market, s.gics_sector, count(*) AS n
    FROM companies c JOIN u ON trim(c.market) = u.market
    JOIN (SELECT DISTINCT gics_sector FROM k) s ON EXISTS (
        SELECT 1 FROM k WHERE k.gics_sector = s.gics_sector
          AND list_contains(list_transform(list_filter(string_split(c.category_list, '|'), lambda p: p <> ''), lambda p: {_plain_sql('p')}), k.key))
    GROUP BY ALL
)
SELECT market, gics_sector, CAST(distance AS INTEGER) AS distance, coalesce(n, 0) AS category_rows
FROM near FULL JOIN said USING (market, gics_sector)"""
