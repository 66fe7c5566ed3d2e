"""Reports on the place normalisation rules, over the distinct place texts of
the raw history (one row per distinct text, null included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions import places
from faultline.plans import models


def _distinct_places(spark: SparkSession, table_dir: str) -> DataFrame:
    return (models.history_table(spark, table_dir).select("properties_place").distinct()
            .withColumn("place_orig", places.place_orig(F.col("properties_place"))))


def place_suffix(spark: SparkSession, table_dir: str) -> DataFrame:
    """place_orig: the lower-cased region after the first comma."""
    return _distinct_places(spark, table_dir)


def place_island(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rule 1: the island-group words, or null."""
    df = _distinct_places(spark, table_dir)
    return df.withColumn("island", places.extract_first(F.col("place_orig"), places.ISLAND_PATTERN))


def place_direction(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rule 2: whether a coast/bay/compass phrase matches, and the text with
    every such phrase removed."""
    df = _distinct_places(spark, table_dir)
    hit = places.matches(F.col("place_orig"), places.DIRECTION_PATTERN)
    return df.select("properties_place", "place_orig", hit.alias("matched"),
                     F.when(hit, places.strip_all(F.col("place_orig"), places.DIRECTION_PATTERN))
                     .alias("stripped"))


def place_sea(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rule 3: the word after 'sea of', or null."""
    df = _distinct_places(spark, table_dir)
    return df.withColumn("sea", places.extract_first(F.col("place_orig"), places.SEA_PATTERN))


def place_region(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rule 4: whether the text mentions 'region', and the words before it."""
    df = _distinct_places(spark, table_dir)
    applies = F.col("place_orig").contains(places.REGION_MARKER)
    return df.select("properties_place", "place_orig", applies.alias("applies"),
                     F.when(applies, places.extract_first(F.col("place_orig"), places.REGION_PATTERN))
                     .alias("region"))


def _normalized(spark: SparkSession, table_dir: str, rules: places.PlaceRules) -> DataFrame:
    df = _distinct_places(spark, table_dir)
    return rules.annotate(df).select("properties_place", "place_orig", "place", "rule")


def place_normalize(spark: SparkSession, table_dir: str) -> DataFrame:
    """The mart's place by the ordered rules, and the rule that decided it."""
    return _normalized(spark, table_dir, places.DEFAULT_RULES)


def place_normalize_fixed(spark: SparkSession, table_dir: str) -> DataFrame:
    """As place_normalize with the corrected direction rule."""
    return _normalized(spark, table_dir, places.FIXED_RULES)


def place_rule_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mart rows decided by each place rule, and how many of them have no place."""
    cur = models.current_table(spark, table_dir)
    rows = models.since_mart_start(cur).select(
        places.place_orig(F.col("properties_place")).alias("place_orig"))
    return (places.DEFAULT_RULES.annotate(rows)
            .groupBy("rule").agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.count_if(F.col("place").isNull()).alias("n_null_place")))


# ---- reference SQL (DuckDB) --------------------------------------------------------

_DISTINCT_SQL = ("SELECT properties_place, "
                 f"{models.PLACE_ORIG_SQL.format(p='properties_place')} AS place_orig "
                 "FROM (SELECT DISTINCT properties_place FROM quake_history)")


def _rule_extract(pattern: str) -> str:
    p = models._re2(pattern)
    return f"CASE WHEN regexp_matches(place_orig, '{p}') THEN regexp_extract(place_orig, '{p}', 1) END"


PLACE_SUFFIX_SQL = _DISTINCT_SQL
PLACE_ISLAND_SQL = (f"SELECT properties_place, place_orig, {_rule_extract(places.ISLAND_PATTERN)} AS island "
                    f"FROM ({_DISTINCT_SQL})")
PLACE_SEA_SQL = (f"SELECT properties_place, place_orig, {_rule_extract(places.SEA_PATTERN)} AS sea "
                 f"FROM ({_DISTINCT_SQL})")
PLACE_REGION_SQL = ("SELECT properties_place, place_orig, contains(place_orig, 'region') AS applies, "
                    f"CASE WHEN contains(place_orig, 'region') THEN {_rule_extract(places.REGION_PATTERN)} END "
                    f"AS region FROM ({_DISTINCT_SQL})")
_D = models._re2(places.DIRECTION_PATTERN)
PLACE_DIRECTION_SQL = (f"SELECT properties_place, place_orig, regexp_matches(place_orig, '{_D}') AS matched, "
                       f"CASE WHEN regexp_matches(place_orig, '{_D}') "
                       f"THEN regexp_replace(place_orig, '{_D}', '', 'g') END AS stripped "
                       f"FROM ({_DISTINCT_SQL})")
PLACE_NORMALIZE_SQL = (f"SELECT properties_place, place_orig, {models.place_sql('place_orig')} AS place, "
                       f"{models.rule_sql('place_orig')} AS rule FROM ({_DISTINCT_SQL})")
PLACE_RULE_AUDIT_SQL = (
    f"SELECT rule, count(*) AS n_rows, count(*) FILTER (WHERE place IS NULL) AS n_null_place FROM ("
    f"SELECT {models.rule_sql('place_orig')} AS rule, {models.place_sql('place_orig')} AS place FROM ("
    f"SELECT {models.PLACE_ORIG_SQL.format(p='properties_place')} AS place_orig "
    f"FROM ({models.CURRENT_SQL}) WHERE properties_time >= TIMESTAMP '1950-01-01')) GROUP BY rule"
)
