"""Recommendation and pattern-mining jobs over cleaned ratings and page visits.

Factorisation is Spark ML's blocked ALS; recommendations use its blocked top-k; itemsets and rules use the
parallel FP-growth; sequential patterns use PrefixSpan.
"""

from __future__ import annotations



from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import with_row_index
from kestrel.operators.reports import keep_report
from kestrel.operators.sampling import hash_uniform
from kestrel.plans.ratings import ratings, latest_valid
from kestrel.plans.visits import visits
from kestrel.session import run_dir


SEED = 42


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_valid(ratings(spark, tables_dir))


def _als(rank: int, iters: int, reg: float, implicit: bool = False, rating: str = "rating") -> ALS:
    return ALS(
        rank=rank, maxIter=iters, regParam=reg, implicitPrefs=implicit, userCol="u", itemCol="i", ratingCol=rating,
        coldStartStrategy="drop", seed=SEED,
    )


def _ids(df: DataFrame) -> DataFrame:
    """Adds ``u`` and ``i``: users and movies numbered from 0 on, since the factorisation takes 32-bit keys only."""
    for key, name in (("user_id", "u"), ("movie_id", "i")):
        numbers = with_row_index(df.select(key).distinct(), [key], name)
        df = df.join(numbers.select(key, F.col(name).cast("int").alias(name)), key)
    return df.select("user_id", "movie_id", *[c for c in df.columns if c not in ("user_id", "movie_id")])


def split_pairs(df: DataFrame, test_fraction: float = 0.2, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Seeded split of (user, movie) pairs by hash, independent of partitioning."""
    u = hash_uniform(seed, ["user_id", "movie_id"])
    tagged = df.withColumn("_u", u)
    return tagged.where(F.col("_u") >= test_fraction).drop("_u"), tagged.where(F.col("_u") < test_fraction).drop("_u")


def explicit_factorisation(clean: DataFrame, rank: int = 10, iters: int = 5, reg: float = 0.01, test_fraction: float = 0.2, save_to: str | None = None):
    """Fit explicit ALS on a seeded 80% of (user, movie) pairs and predict the held-out rest.

    Ratings are centred on the training mean before factorising and the mean is added back, so the
    factors model only deviations; predictions are clipped to the 0.5 to 5.0 rating scale.  Test pairs
    whose user or movie is absent from training are dropped (cold start).  Returns the model and the training and the
    test pairs with their predictions.  With ``save_to`` the model is saved there and the reloaded one predicts.
    """
    ids = _ids(clean)
    train, test = split_pairs(ids, test_fraction)
    mean = F.lit(train.agg(F.avg("rating")).first()[0])
    centred = train.withColumn("dev", F.col("rating") - mean)
    model = _als(rank, iters, reg, rating="dev").fit(centred)
    model = save_and_reload(model, save_to) if save_to else model
    pred = F.least(F.greatest(F.col("prediction") + F.col("m"), F.lit(0.5)), F.lit(5.0)).cast("float")
    scored = [model.transform(part.withColumn("m", mean)).select("user_id", "movie_id", "rating", pred.alias("prediction")) for part in (train, test)]
    return model, *scored


def als_ratings_predictions(spark: SparkSession, tables_dir: str):
    return explicit_factorisation(clean_ratings(spark, tables_dir))


def als_ratings_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of an explicit rank-10 factorisation of the cleaned ratings, made by the saved model.

    The report has the model's folder and its error on training and held-out pairs.
    """
    path = run_dir(spark, "ratings_model")
    _, train, pred = explicit_factorisation(clean_ratings(spark, tables_dir), save_to=path)
    keep_report(spark, "als_ratings", {"model": path, "rmse": rmse(pred, "rating", "prediction"), "train_rmse": rmse(train, "rating", "prediction")})
    return pred


def rmse(df: DataFrame, a: str, b: str) -> float:
    return df.agg(F.sqrt(F.avg((F.col(a) - F.col(b)) ** 2))).first()[0]


def save_and_reload(model, path: str):
    """Persist a fitted model and load it back."""
    model.write().overwrite().save(path)
    return type(model).load(path)


def als_implicit_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implicit factorisation with confidence rating - 2.5; predictions clamped to [0, 1] against liked (> 2.5)."""
    clean = _ids(clean_ratings(spark, tables_dir)).withColumn("pref", F.col("rating") - 2.5)
    train, test = split_pairs(clean)
    model = _als(10, 20, 1.0, implicit=True, rating="pref").fit(train)
    out = model.transform(test).select(
        "user_id",
        "movie_id",
        F.when(F.col("rating") > 2.5, 1.0).otherwise(0.0).alias("actual"),
        F.least(F.greatest(F.col("prediction").cast("double"), F.lit(0.0)), F.lit(1.0)).alias("prediction"),
    )
    keep_report(spark, "als_implicit", {"rmse": rmse(out, "actual", "prediction")})
    return out


def _top_k(model, rated: DataFrame, k: int) -> DataFrame:
    """The model's best ``k`` movies for each user, under the ids of the ratings it was fitted on."""
    best = model.recommendForAllUsers(k).select("u", F.posexplode("recommendations").alias("p", "r")).select("u", "p", "r.i", "r.rating")
    users, movies = rated.select("u", "user_id").distinct(), rated.select("i", "movie_id").distinct()
    return best.join(users, "u").join(movies, "i").select("user_id", (F.col("p") + 1).cast("int").alias("position"), "movie_id", F.col("rating").alias("score"))


def movie_top10_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    clean = _ids(clean_ratings(spark, tables_dir))
    model = _als(10, 10, 0.01).fit(clean)
    return _top_k(model, clean, k)


def recommendation_ranking_metrics(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Precision at 1, 3, 5, MAP and NDCG at 1, 3, 5 of the top-k recommendations against liked movies.

    A movie is relevant when its shifted rating (rating - 2.5) is positive.  Metrics follow Spark's ranking
    definitions with binary relevance and are averaged over every user with a rating.
    """
    clean = _ids(clean_ratings(spark, tables_dir)).withColumn("shifted", F.col("rating") - 2.5)
    model = _als(10, 10, 0.01, rating="shifted").fit(clean)
    recs = _top_k(model, clean, k).groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("position", "movie_id"))).alias("r"))
    recs = recs.select("user_id", F.col("r.movie_id").alias("pred"))
    rel = clean.groupBy("user_id").agg(F.collect_set(F.when(F.col("shifted") > 0, F.col("movie_id"))).alias("rel"))
    j = rel.join(recs, "user_id", "left").withColumn("pred", F.coalesce("pred", F.array().cast("array<bigint>")))
    hit = F.transform("pred", lambda m: F.array_contains(F.col("rel"), m).cast("int"))
    n_rel = F.size("rel")

    def precision_at(n):
        return F.aggregate(F.slice(hit, 1, n), F.lit(0), lambda a, b: a + b) / F.lit(float(n))

    def ndcg_at(n):
        dcg = F.aggregate(
            F.transform(F.slice(hit, 1, n), lambda h, i: h / F.log2(i + 2.0)), F.lit(0.0), lambda a, b: a + b
        )
        ideal = F.aggregate(
            F.transform(F.sequence(F.lit(0), F.least(n_rel, F.lit(n)) - 1), lambda i: 1.0 / F.log2(i + 2.0)), F.lit(0.0), lambda a, b: a + b
        )
        return F.when(n_rel > 0, dcg / ideal).otherwise(0.0)

    cum = F.transform(hit, lambda h, i: h * F.aggregate(F.slice(hit, 1, i + 1), F.lit(0), lambda a, b: a + b) / (i + 1.0))
    ap = F.when(n_rel > 0, F.aggregate(cum, F.lit(0.0), lambda a, b: a + b) / n_rel).otherwise(0.0)
    per_user = j.select(
        precision_at(1).alias("precision_at_1"), precision_at(3).alias("precision_at_3"), precision_at(5).alias("precision_at_5"),
        ap.alias("mean_average_precision"), ndcg_at(1).alias("ndcg_at_1"), ndcg_at(3).alias("ndcg_at_3"), ndcg_at(5).alias("ndcg_at_5"),
    )
    names = per_user.columns
    m = per_user.agg(*[F.avg(c).alias(c) for c in names])
    return m.select(F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in names])).alias("s")).select("s.*")


def liked_baskets(spark: SparkSession, tables_dir: str, min_rating: float = 4.0) -> DataFrame:
    """Per user, the set of movies rated at least ``min_rating``; users with none have no basket."""
    clean = clean_ratings(spark, tables_dir).where(F.col("rating") >= min_rating)
    return clean.groupBy("user_id").agg(F.array_distinct(F.collect_list("movie_id")).alias("items"))


def itemset_model(spark: SparkSession, tables_dir: str, min_support: float = 0.05, min_confidence: float = 0.8):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(liked_baskets(spark, tables_dir))


def movie_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = itemset_model(spark, tables_dir)
    return m.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))


def movie_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = itemset_model(spark, tables_dir)
    return m.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].cast("bigint").alias("consequent"), "confidence", "lift"
    )


def url_sequence_patterns(spark: SparkSession, tables_dir: str, min_support: float = 0.5, max_len: int = 5) -> DataFrame:
    """Frequent sequences of per-day page sets across users (PrefixSpan)."""
    v = visits(spark, tables_dir).where(F.col("user_id").isNotNull())
    days = v.groupBy("user_id", F.to_date("event_time").alias("day")).agg(F.array_sort(F.collect_set("url")).alias("urls"))
    seqs = days.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("day", "urls"))).alias("s")).select(
        F.col("s.urls").alias("sequence")
    )
    ps = PrefixSpan(minSupport=min_support, maxPatternLength=max_len, sequenceCol="sequence")
    pats = ps.findFrequentSequentialPatterns(seqs)
    return pats.select(F.transform("sequence", lambda s: F.array_sort(s)).alias("pattern"), F.col("freq").cast("bigint").alias("freq"))



