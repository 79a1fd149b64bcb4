"""Airport lists and maker-space regions (tables ``airports``, ``makerspaces``, ``postcode_areas``).

Lookups against ``postcode_areas`` are plain equi-joins; Spark broadcasts the area table when its size
statistics are under the broadcast threshold and shuffles otherwise.  The prefix matches are rewritten as
equi-joins on generated prefixes, so no nested-loop join is planned.  Maker spaces are counted per distinct
postcode before the join, which keeps repeated postcodes from multiplying the join work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import prefixes
from kestrel.session import run_dir
from kestrel.sources import files as out
from kestrel.sources.tables import read_table

COUNTRY = "Valoria"
LATITUDE = 40.0


def export_airports_in_country(spark: SparkSession, tables_dir: str, path: str, country: str = COUNTRY) -> DataFrame:
    """Name and city of every airport in one country (exact comparison), also written as comma-separated text with quoted fields."""
    found = read_table(spark, tables_dir, "airports").where(F.col("country") == country).select("airport_id", "name", "city")
    out.write_quoted_csv(found, path)
    return found


def airports_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_airports_in_country(spark, tables_dir, run_dir(spark, "airports"))


AIRPORTS_IN_COUNTRY_SQL = "SELECT airport_id, name, city FROM airports WHERE country = 'Valoria'"


def airports_by_latitude(spark: SparkSession, tables_dir: str, threshold: float = LATITUDE) -> DataFrame:
    """Airports strictly north of a latitude; a null latitude never qualifies."""
    a = read_table(spark, tables_dir, "airports")
    return a.where(F.col("latitude") > threshold).select("airport_id", "name", "latitude")


AIRPORTS_BY_LATITUDE_SQL = "SELECT airport_id, name, latitude FROM airports WHERE latitude > 40.0"


def airports_not_in_country(spark: SparkSession, tables_dir: str, country: str = COUNTRY) -> DataFrame:
    a = read_table(spark, tables_dir, "airports")
    return a.where(F.col("country") != country).select("airport_id", "name", "country")


AIRPORTS_NOT_IN_COUNTRY_SQL = "SELECT airport_id, name, country FROM airports WHERE country <> 'Valoria'"


def airports_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All airport names per country, duplicates kept, sorted by code point."""
    a = read_table(spark, tables_dir, "airports")
    g = a.groupBy("country").agg(F.collect_list("name").alias("names"))
    return g.select("country", F.size("names").cast("bigint").alias("airports"), F.array_sort("names").alias("names"))


AIRPORTS_BY_COUNTRY_SQL = """
SELECT country, count(*)::BIGINT AS airports, list_sort(list(name)) AS names
FROM airports GROUP BY country
"""


def airports_uppercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = read_table(spark, tables_dir, "airports")
    return a.select("airport_id", "name", F.upper("country").alias("country_upper"))


AIRPORTS_UPPERCASE_SQL = "SELECT airport_id, name, upper(country) AS country_upper FROM airports"


def _postcode_counts(spark: SparkSession, tables_dir: str, postcode) -> DataFrame:
    spaces = read_table(spark, tables_dir, "makerspaces")
    return spaces.groupBy(postcode.alias("pc")).agg(F.count(F.lit(1)).alias("n"))


def makerspace_region_counts(spark: SparkSession, tables_dir: str, default: str = "Unknown") -> DataFrame:
    """Spaces per region by exact lookup of the outward code (trimmed postcode up to its first space)."""
    per_pc = _postcode_counts(spark, tables_dir, F.trim("postcode")).where(F.col("pc").isNotNull() & (F.col("pc") != ""))
    keyed = per_pc.withColumn("outcode", F.substring_index("pc", " ", 1))
    areas = read_table(spark, tables_dir, "postcode_areas").select("outcode", "region")
    joined = keyed.join(areas, "outcode", "left")
    return joined.groupBy(F.coalesce("region", F.lit(default)).alias("region")).agg(F.sum("n").cast("bigint").alias("spaces"))


MAKERSPACE_REGION_COUNTS_SQL = """
WITH m AS (SELECT trim(postcode) AS pc FROM makerspaces WHERE postcode IS NOT NULL AND trim(postcode) <> '')
SELECT coalesce(a.region, 'Unknown') AS region, count(*)::BIGINT AS spaces
FROM m LEFT JOIN postcode_areas a ON a.outcode = split_part(m.pc, ' ', 1)
GROUP BY 1
"""


def makerspace_region_shortest_prefix(spark: SparkSession, tables_dir: str, default: str = "Unknown") -> DataFrame:
    """Spaces per region by the shortest area code that prefixes the postcode with all white space removed."""
    per_pc = _postcode_counts(spark, tables_dir, F.regexp_replace("postcode", r"\s+", "")).where(
        F.col("pc").isNotNull() & (F.col("pc") != "")
    )
    areas = read_table(spark, tables_dir, "postcode_areas").select("outcode", "region")
    candidates = per_pc.select("pc", "n", F.posexplode(prefixes(F.col("pc"))).alias("len", "outcode"))
    matched = candidates.join(areas, "outcode").groupBy("pc").agg(F.min_by("region", "len").alias("region"))
    joined = per_pc.join(matched, "pc", "left")
    return joined.groupBy(F.coalesce("region", F.lit(default)).alias("region")).agg(F.sum("n").cast("bigint").alias("spaces"))


MAKERSPACE_REGION_SHORTEST_PREFIX_SQL = """
WITH m AS (
  SELECT regexp_replace(postcode, '\\s+', '', 'g') AS pc, row_number() OVER () AS rid FROM makerspaces
), k AS (SELECT * FROM m WHERE pc IS NOT NULL AND pc <> ''),
best AS (
  SELECT k.rid, arg_min(a.region, length(a.outcode)) AS region
  FROM k JOIN postcode_areas a ON starts_with(k.pc, a.outcode) GROUP BY k.rid
)
SELECT coalesce(best.region, 'Unknown') AS region, count(*)::BIGINT AS spaces
FROM k LEFT JOIN best USING (rid) GROUP BY 1
"""


def makerspace_region_prefix_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join of spaces to every area whose code plus one space starts the postcode as written; rows per region.

    Each candidate code is the text before one of the postcode's spaces, so the theta join becomes an
    equi-join on (candidate = outcode).
    """
    per_pc = _postcode_counts(spark, tables_dir, F.col("postcode"))
    parts = F.split(F.col("pc"), " ")
    heads = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda k: F.array_join(F.slice(parts, 1, k), " "),
    )
    cand = per_pc.where(F.col("pc").contains(" ")).select("pc", F.explode(F.array_distinct(heads)).alias("outcode"))
    areas = read_table(spark, tables_dir, "postcode_areas").select("outcode", "region")
    matches = cand.join(areas, "outcode").select(F.col("pc").alias("matched_pc"), "region")
    joined = per_pc.join(matches, F.col("pc") == F.col("matched_pc"), "left").select("n", "region")
    return joined.groupBy("region").agg(F.sum("n").cast("bigint").alias("rows"))


MAKERSPACE_REGION_PREFIX_JOIN_SQL = """
SELECT a.region AS region, count(*)::BIGINT AS rows
FROM makerspaces m LEFT JOIN postcode_areas a ON starts_with(m.postcode, a.outcode || ' ')
GROUP BY 1
"""
