"""Handing tables to other tools and taking them back: delimited text, JSON lines, edge lists, sparse vectors.

Each job writes a table in the other format below the shared work folder, reads it with a declared schema and
returns what arrived, so a lossy format or a wrong option shows as missing or changed rows.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.relational import filter_present, run_sql, split_fields
from kestrel.operators.vectors import clean_points
from kestrel.session import run_dir
from kestrel.sources import files as io
from kestrel.sources.tables import read_table, table_path


def ratings_delimited_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings through ``user::movie::rating::seconds`` text, the usual exchange format of rating sets."""
    rated = read_table(spark, tables_dir, "movie_ratings").select("user_id", "movie_id", "rating", F.unix_seconds("rated_at").alias("seconds"))
    path = run_dir(spark, "ratings_text")
    io.write_text_lines(rated, path, sep="::")
    schema = T.StructType().add("user_id", "long").add("movie_id", "long").add("rating", "float").add("seconds", "long")
    return io.read_delimited(spark, path, "::", schema)


RATINGS_DELIMITED_ROUNDTRIP_SQL = "SELECT user_id, movie_id, rating, floor(epoch(rated_at))::BIGINT AS seconds FROM movie_ratings"


def accounts_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts through JSON lines; names with any characters and missing ages must survive."""
    accounts = read_table(spark, tables_dir, "accounts").select("account_id", "username", "display_name", "age")
    path = run_dir(spark, "accounts_json")
    accounts.write.json(path)
    return io.read_json(spark, path, accounts.schema)


ACCOUNTS_JSON_ROUNDTRIP_SQL = "SELECT account_id, username, display_name, age FROM accounts"


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts that follow each other, from the follow graph as an edge-list file with the smaller id first."""
    follows = read_table(spark, tables_dir, "follows").where("src <> dst").select("src", "dst").distinct()
    path = run_dir(spark, "follow_edges")
    io.write_text_lines(follows, path, sep="\t")
    pairs = io.read_edge_list(spark, path, canonical=True)
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")).where("links = 2").select("src", "dst")


MUTUAL_FOLLOWS_SQL = """
SELECT DISTINCT a.src, a.dst FROM follows a JOIN follows b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""


def embeddings_sparse_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled embeddings through ``label index:value`` text; returns the squared length of every vector by label."""
    labelled = clean_points(read_table(spark, tables_dir, "embeddings")).where("label is not null")
    path = run_dir(spark, "embeddings_libsvm")
    labelled.select(F.col("label").cast("double").alias("label"), array_to_vector("x").alias("features")).write.format("libsvm").save(path)
    back = io.read_libsvm(spark, path)
    squares = F.aggregate(F.transform(vector_to_array("features"), lambda x: x * x), F.lit(0.0), lambda a, b: a + b)
    return back.groupBy(F.col("label").cast("int").alias("label")).agg(F.count(F.lit(1)).alias("vectors"), F.sum(squares).alias("squared_length"))


EMBEDDINGS_SPARSE_ROUNDTRIP_SQL = """
SELECT label, count(*) AS vectors, sum(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS squared_length
FROM embeddings WHERE embedding IS NOT NULL AND label IS NOT NULL GROUP BY label
"""


def listings_merged_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings stored in two versions, the older without the price per square foot, read as one table by version."""
    listings = read_table(spark, tables_dir, "houses").select("mls", "price", "price_sq_ft")
    path = run_dir(spark, "listing_versions")
    old = F.col("mls") % 2 == 0
    listings.where(old).drop("price_sq_ft").write.parquet(f"{path}/version=1")
    listings.where(~old).write.parquet(f"{path}/version=2")
    merged = io.read_merged_partitions(spark, path)
    return merged.groupBy("version").agg(F.count(F.lit(1)).alias("listings"), F.count("price_sq_ft").alias("with_price_sq_ft"), F.sum("price").alias("total_price"))


LISTINGS_MERGED_VERSIONS_SQL = """
SELECT (1 + mls % 2)::INTEGER AS version, count(*) AS listings, count(price_sq_ft) FILTER (WHERE mls % 2 = 1) AS with_price_sq_ft, sum(price) AS total_price
FROM houses GROUP BY 1
"""


def airports_by_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports and their mean altitude for each time zone, by SQL on the stored file."""
    path = table_path(tables_dir, "airports")
    return run_sql(spark, "SELECT tz, count(*) AS airports, avg(altitude) AS mean_altitude FROM stored_airports GROUP BY tz", {"stored_airports": io.query_file(spark, "parquet", path, "tz, altitude")})


AIRPORTS_BY_TIMEZONE_SQL = "SELECT tz, count(*) AS airports, avg(altitude) AS mean_altitude FROM airports GROUP BY tz"


def makerspace_postcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maker spaces that gave a name and a two-part postcode, with its parts; others cannot be placed on a map."""
    answers = filter_present(read_table(spark, tables_dir, "makerspaces").select("space_name", "postcode"), ["space_name", "postcode"])
    parts = split_fields(answers.withColumn("typed", F.regexp_replace(F.trim("postcode"), " +", " ")), "typed", " ", ["outcode", "incode"])
    return filter_present(parts, ["outcode", "incode"]).select("space_name", F.upper("outcode").alias("outcode"), F.upper("incode").alias("incode"))


MAKERSPACE_POSTCODES_SQL = """
WITH p AS (SELECT space_name, string_split(regexp_replace(trim(postcode), ' +', ' ', 'g'), ' ') AS parts FROM makerspaces WHERE space_name <> '' AND postcode <> '')
SELECT space_name, upper(parts[1]) AS outcode, upper(parts[2]) AS incode FROM p WHERE parts[1] <> '' AND parts[2] <> ''
"""
