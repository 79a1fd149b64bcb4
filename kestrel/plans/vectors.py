"""Embedding-vector jobs (table ``embeddings``): clustering, classifiers, scalers, statistics, projections
and similarity joins.

Points are rows whose embedding is present with no null element.  Estimators are Spark ML's distributed
implementations; results carry vectors as ``array<double>``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import classification as C
from pyspark.ml import clustering as K
from pyspark.ml import feature as FT
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import reports
from kestrel.operators.vectors import clean_points, lloyd_kmeans, logistic_descent, nearest_centre
from kestrel.sources.tables import read_table, spread

SEED = 42


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_points(read_table(spark, tables_dir, "embeddings"))


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points(spark, tables_dir).where(F.col("label").isNotNull()).withColumn("y", F.col("label").cast("double"))


def binary_target(df: DataFrame) -> DataFrame:
    return df.withColumn("target", F.when(F.col("label") >= 5, 1).otherwise(0)).withColumn("t", F.col("target").cast("double"))


# --- clustering -----------------------------------------------------------------------------------


def kmeans_model(spark: SparkSession, tables_dir: str, k: int = 10):
    km = K.KMeans(k=k, maxIter=20, seed=SEED, initMode="k-means||", featuresCol="features")
    return km.fit(points(spark, tables_dir))


def kmeans_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten k-means clusters; each point labelled with its nearest centre.  Centres and cost are kept as a report."""
    model = kmeans_model(spark, tables_dir)
    reports.keep_report(spark, "kmeans", reports.clusters_report(model))
    return model.transform(points(spark, tables_dir)).select("vec_id", F.col("prediction").cast("int").alias("cluster"))


def kmeans_lloyd_fixed_start(spark: SparkSession, tables_dir: str, k: int = 4, tol: float = 0.001, max_iter: int = 100) -> DataFrame:
    """Lloyd refinement of the k points with the smallest ids; one row per centre and dimension."""
    pts = points(spark, tables_dir)
    start = [r.x for r in pts.orderBy("vec_id").limit(k).select("x").collect()]
    centres, _ = lloyd_kmeans(pts, start, tol, max_iter)
    rows = [(i, j, float(v)) for i, c in enumerate(centres) for j, v in enumerate(c)]
    return spark.createDataFrame(rows, "centre int, dim int, value double")


def bisecting_kmeans_model(spark: SparkSession, tables_dir: str, k: int = 10):
    """Divisive clustering; ``clusterCenters()`` are the leaf centres and ``summary.trainingCost`` the cost."""
    return K.BisectingKMeans(k=k, seed=SEED, featuresCol="features").fit(points(spark, tables_dir))


def bisecting_kmeans_embeddings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each point labelled with its nearest leaf centre.

    The model's own ``transform`` descends the split tree, which can pick a leaf that is not the closest;
    assigning by distance to the leaf centres makes every label the nearest one.
    """
    model = bisecting_kmeans_model(spark, tables_dir, k)
    reports.keep_report(spark, "bisecting_kmeans", reports.clusters_report(model))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return points(spark, tables_dir).select("vec_id", nearest_centre(F.col("x"), centres).cast("int").alias("cluster"))


def gaussian_mixture_embeddings(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Membership probabilities in a Gaussian mixture; the components are kept as a report."""
    pts = points(spark, tables_dir)
    model = K.GaussianMixture(k=k, maxIter=100, seed=SEED, featuresCol="features").fit(pts)
    reports.keep_report(spark, "gaussian_mixture", reports.mixture_report(model))
    return model.transform(pts).select(
        "vec_id", F.col("prediction").cast("int").alias("cluster"), vector_to_array("probability").alias("probability")
    )


# --- hand-written learners -----------------------------------------------------------------------


def logistic_gradient_descent(spark: SparkSession, tables_dir: str, rounds: int = 5) -> DataFrame:
    pts = labelled(spark, tables_dir).withColumn("y", F.when(F.col("label") >= 5, 1.0).otherwise(-1.0))
    dim = len(pts.select("x").first().x)
    w = logistic_descent(pts, dim, rounds)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(w)], "dim int, weight double")


# --- classifiers ---------------------------------------------------------------------------------


def _predictions(model, df: DataFrame, cols: list[str]) -> DataFrame:
    return model.transform(df).select(*cols)


def multinomial_logistic_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Softmax classifier; coefficients and intercepts are kept as a report."""
    df = labelled(spark, tables_dir)
    lr = C.LogisticRegression(family="multinomial", regParam=0.3, elasticNetParam=0.8, maxIter=100, labelCol="y")
    model = lr.fit(df)
    reports.keep_report(spark, "multinomial_logistic", reports.softmax_report(model))
    return model.transform(df).select("vec_id", "label", "prediction", vector_to_array("probability").alias("probability"))


def tree_classifier(maxDepth: int = 5, maxBins: int = 32, impurity: str = "gini", label: str = "y"):
    return C.DecisionTreeClassifier(maxDepth=maxDepth, maxBins=maxBins, impurity=impurity, labelCol=label, seed=SEED)


def tree_classifier_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-5 Gini tree; its text and its accuracy on a hold-out are kept as a report."""
    df = labelled(spark, tables_dir)
    model = tree_classifier().fit(df)
    reports.keep_report(spark, "tree_classifier", {"tree": model.toDebugString, "holdout_accuracy": reports.holdout_accuracy(tree_classifier(), df, "y", "vec_id", SEED)})
    return _predictions(model, df, ["vec_id", "label", "prediction"])


def forest_classifier_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = labelled(spark, tables_dir)
    rf = C.RandomForestClassifier(numTrees=10, maxDepth=5, featureSubsetStrategy="auto", seed=SEED, labelCol="y")
    reports.keep_report(spark, "forest_classifier", {"holdout_accuracy": reports.holdout_accuracy(rf, df, "y", "vec_id", SEED)})
    return rf.fit(df).transform(df).select("vec_id", "label", "prediction", vector_to_array("probability").alias("probability"))


def gbt_classifier_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = binary_target(labelled(spark, tables_dir))
    gbt = C.GBTClassifier(maxIter=10, maxDepth=5, lossType="logistic", seed=SEED, labelCol="t")
    reports.keep_report(spark, "gbt_classifier", {"holdout_accuracy": reports.holdout_accuracy(gbt, df, "t", "vec_id", SEED)})
    return gbt.fit(df).transform(df).select("vec_id", "target", "prediction")


def mlp_classifier_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = labelled(spark, tables_dir)
    dim = len(df.select("x").first().x)
    mlp = C.MultilayerPerceptronClassifier(layers=[dim, 32, 16, 10], maxIter=100, blockSize=128, seed=SEED, labelCol="y")
    out = mlp.fit(df).transform(df)
    reports.keep_report(spark, "mlp_classifier", {"training_accuracy": reports.accuracy(out, "y")})
    return out.select("vec_id", "label", "prediction")


def linear_svm_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = binary_target(labelled(spark, tables_dir))
    svm = C.LinearSVC(regParam=0.01, maxIter=100, fitIntercept=True, labelCol="t")
    out = svm.fit(df).transform(df)
    reports.keep_report(spark, "linear_svm", {"area_under_roc": reports.area_under_roc(out, "t")})
    margin = vector_to_array("rawPrediction")[1]
    return out.select("vec_id", "target", margin.alias("margin"), F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"))


def one_vs_rest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = labelled(spark, tables_dir)
    base = C.LogisticRegression(maxIter=100, tol=1e-6)
    ovr = C.OneVsRest(classifier=base, labelCol="y")
    held = reports.holdout_accuracy(ovr, df, "y", "vec_id", SEED)
    reports.keep_report(spark, "one_vs_rest", {"holdout_error": None if held is None else 1 - held})
    return ovr.fit(df).transform(df).select("vec_id", "label", "prediction")


# --- statistics and linear algebra ---------------------------------------------------------------


def vector_summary_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dimension mean, sample variance, non-zeros, min and max from one ``Summarizer`` aggregate."""
    pts = points(spark, tables_dir)
    s = Summarizer.metrics("mean", "variance", "numNonZeros", "min", "max", "count")
    row = pts.agg(s.summary(F.col("features")).alias("s")).select(
        vector_to_array("s.mean").alias("mean"),
        vector_to_array("s.variance").alias("variance"),
        vector_to_array("s.numNonZeros").alias("nz"),
        vector_to_array("s.min").alias("min"),
        vector_to_array("s.max").alias("max"),
        F.col("s.count").alias("n"),
    )
    z = F.arrays_zip("mean", "variance", "nz", "min", "max")
    out = row.select("n", F.posexplode(z).alias("dim", "v"))
    return out.select(
        F.col("dim").cast("int").alias("dim"),
        F.col("v.mean").alias("mean"),
        F.when(F.col("n") >= 2, F.col("v.variance")).alias("variance"),
        F.col("v.nz").cast("bigint").alias("nonzeros"),
        F.col("v.min").alias("min"),
        F.col("v.max").alias("max"),
    )


def embedding_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of dimensions (d × d, computed by Spark's distributed Gram)."""
    m = Correlation.corr(points(spark, tables_dir), "features", "pearson").first()[0].toArray()
    rows = [(i, j, float(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1])]
    return spark.createDataFrame(rows, "i int, j int, correlation double")


def gram_matrix(df: DataFrame, col: str = "x") -> np.ndarray:
    """XᵀX of an array column, from one JVM aggregate: each row contributes its flattened outer product to a
    ``Summarizer`` sum, so partial sums form inside every partition and only d² numbers per partition move."""
    x = F.col(col)
    outer = F.flatten(F.transform(x, lambda a: F.transform(x, lambda b: a * b)))
    total = df.agg(Summarizer.sum(array_to_vector(outer)).alias("g")).first().g.toArray()
    d = int(round(len(total) ** 0.5))
    return total.reshape(d, d)


def exact_column_cosines(df: DataFrame) -> np.ndarray:
    """Exact cosine of every column pair from the Gram matrix (NaN where a column is all zero)."""
    g = gram_matrix(df)
    norms = np.sqrt(np.diag(g))
    with np.errstate(divide="ignore", invalid="ignore"):
        return g / np.outer(norms, norms)


def column_cosine_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact cosine similarity of every pair of columns (i < j), from the Gram matrix of all rows; the reported error is 0.

    The aggregate's cost grows with the rows; what moves is one matrix of the columns for each partition.
    """
    cosines = exact_column_cosines(points(spark, tables_dir))
    reports.keep_report(spark, "column_cosines", {"mean_absolute_error": 0.0, "method": "exact"})
    rows = [(i, j, float(c)) for (i, j), c in np.ndenumerate(cosines) if i < j and np.isfinite(c)]
    return spark.createDataFrame(rows, "i int, j int, similarity double")


def pca_model(spark: SparkSession, tables_dir: str, k: int = 3):
    return FT.PCA(k=k, inputCol="features", outputCol="proj").fit(points(spark, tables_dir))


def pca_embeddings(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Projection of each uncentred point on the top-k principal components; the variance each explains is kept as a report."""
    model = pca_model(spark, tables_dir, k)
    reports.keep_report(spark, "pca", {"explained_variance": model.explainedVariance.toArray().tolist()})
    return model.transform(points(spark, tables_dir)).select("vec_id", vector_to_array("proj").alias("projection"))


def svd(df: DataFrame, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Top-k singular values and right singular vectors of a tall, narrow matrix.

    The Gram matrix XᵀX is computed on Spark; its d × d eigenproblem is model-sized and solved locally.
    """
    vals, vecs = np.linalg.eigh(gram_matrix(df))
    order = np.argsort(vals)[::-1][:k]
    return np.sqrt(np.clip(vals[order], 0.0, None)), vecs[:, order]


def svd_embeddings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top singular values of the uncentred embedding matrix; their right singular vectors are kept as a report."""
    values, vectors = svd(points(spark, tables_dir), k)
    reports.keep_report(spark, "svd", {"right_singular_vectors": vectors.T.tolist()})
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "index int, singular_value double")


def embedding_scalers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector scaled four ways; the statistics are per dimension over all points."""
    from pyspark.ml import Pipeline

    pts = points(spark, tables_dir)
    stages = [
        FT.StandardScaler(withMean=False, withStd=True, inputCol="features", outputCol="std_v"),
        FT.MinMaxScaler(inputCol="features", outputCol="mm_v"),
        FT.MaxAbsScaler(inputCol="features", outputCol="ma_v"),
        FT.Normalizer(p=2.0, inputCol="features", outputCol="unit_v"),
    ]
    out = Pipeline(stages=stages).fit(pts).transform(pts)
    return out.select(
        "vec_id",
        vector_to_array("std_v").alias("std_scaled"),
        vector_to_array("mm_v").alias("minmax"),
        vector_to_array("ma_v").alias("maxabs"),
        vector_to_array("unit_v").alias("unit"),
    )


# --- similarity joins ----------------------------------------------------------------------------


#: Points of one block; two blocks and their distances take about 200 MB in a task.
BLOCK_POINTS = 4_000


def block_pairs(left: pd.DataFrame, right: pd.DataFrame, threshold: float, within: bool) -> Iterator[pd.DataFrame]:
    """(id_a, id_b, distance) of the points of two blocks that share a hash and lie within ``threshold``, each pair of ids once.

    One matrix product finds the pairs that can be near enough; their distances are then computed from the differences.
    """
    a, b = np.stack(left["x"].to_numpy()), np.stack(right["x"].to_numpy())
    hashes_a, hashes_b = np.stack(left["hashes"].to_numpy()), np.stack(right["hashes"].to_numpy())
    ids_a, ids_b = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
    norms_a, norms_b = (a * a).sum(axis=1), (b * b).sum(axis=1)
    for at in range(0, len(a), 500):
        some = slice(at, at + 500)
        squares = norms_a[some, None] + norms_b - 2 * (a[some] @ b.T)
        # a little off for rounding, which grows with the norms
        slack = 1e-9 * (1 + norms_a[some, None] + norms_b)
        i, j = np.nonzero(~(squares > threshold * threshold + slack))
        i += at
        keep = (hashes_a[i] == hashes_b[j]).any(axis=1) & ((ids_a[i] < ids_b[j]) if within else (ids_a[i] != ids_b[j]))
        i, j = i[keep], j[keep]
        distance = np.sqrt(((a[i] - b[j]) ** 2).sum(axis=1))
        near = distance <= threshold
        first, second = ids_a[i[near]], ids_b[j[near]]
        yield pd.DataFrame({"id_a": np.minimum(first, second), "id_b": np.maximum(first, second), "distance": distance[near]})


def near_pairs(hashed: DataFrame, threshold: float) -> DataFrame:
    """(id_a, id_b, distance) of all points (vec_id, x, hashes) that share a hash and lie within ``threshold``.

    Points are dealt to blocks by id, and a task compares two blocks.  A frequent hash then costs no more than a rare
    one, and candidates never leave their task.
    """
    blocks = -(-hashed.count() // BLOCK_POINTS)
    placed = hashed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))).cast("int"))
    others = F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))
    met = placed.withColumn("other", F.explode(others)).select(
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "vec_id", "x", "hashes"
    )

    def compare(points: pd.DataFrame) -> pd.DataFrame:
        low, high = points["low"].iloc[0], points["high"].iloc[0]
        left, right = points[points["block"] == low], points[points["block"] == high]
        found = list(block_pairs(left, right, threshold, low == high)) if len(left) and len(right) else []
        pairs = pd.concat(found) if found else pd.DataFrame({"id_a": [], "id_b": [], "distance": []})
        # all points of an id are in one block, so a repeated pair of ids shows up here
        return pairs if points["vec_id"].is_unique else pairs.drop_duplicates(["id_a", "id_b"])

    tasks = min(blocks * (blocks + 1) // 2, 10_000)
    return met.repartition(max(1, tasks), "low", "high").groupBy("low", "high").applyInPandas(compare, "id_a long, id_b long, distance double")


def euclidean_lsh_join(spark: SparkSession, tables_dir: str, threshold: float = 1.2, bucket_length: float = 2.0, tables: int = 3) -> DataFrame:
    """Approximate self-join on Euclidean distance with random-projection LSH; each pair once, exact distance."""
    pts = points(spark, tables_dir).where(F.col("vec_id").isNotNull()).select("vec_id", "x", "features")
    lsh = FT.BucketedRandomProjectionLSH(inputCol="features", outputCol="h", bucketLength=bucket_length, numHashTables=tables, seed=SEED)
    hashes = F.transform("h", lambda v: vector_to_array(v)[0])
    return near_pairs(lsh.fit(pts).transform(pts).select("vec_id", "x", hashes.alias("hashes")), threshold)


def nearest_neighbors_lsh(spark: SparkSession, tables_dir: str, k: int = 2, bucket_length: float = 2.0, tables: int = 3) -> DataFrame:
    """Approximate k nearest points to the point with the smallest id (the point itself excluded)."""
    pts = points(spark, tables_dir).select("vec_id", "features")
    q = pts.orderBy("vec_id").first()
    lsh = FT.BucketedRandomProjectionLSH(inputCol="features", outputCol="h", bucketLength=bucket_length, numHashTables=tables, seed=SEED)
    model = lsh.fit(pts)
    others = pts.where(F.col("vec_id") != q.vec_id)
    near = model.approxNearestNeighbors(others, q.features, k, distCol="distance")
    return near.select("vec_id", "distance")


EUCLIDEAN_PAIRS_SQL = """
WITH p AS (SELECT vec_id, embedding::DOUBLE[] AS x FROM embeddings WHERE embedding IS NOT NULL)
SELECT a.vec_id AS id_a, b.vec_id AS id_b, sqrt(list_sum(list_transform(list_zip(a.x, b.x), lambda t: (t[1] - t[2]) ^ 2))) AS distance
FROM p a JOIN p b ON a.vec_id < b.vec_id
WHERE sqrt(list_sum(list_transform(list_zip(a.x, b.x), lambda t: (t[1] - t[2]) ^ 2))) <= 1.2
"""


def minhash_bands(sets: DataFrame, id_col: str, rows_per_band: int, bands: int, seed: int = SEED) -> DataFrame:
    """(id, band, key) rows: banded MinHash keys of each set of words.

    The words are exploded once; each of the ``rows_per_band × bands`` seeded hash functions is a plain
    ``xxhash64`` whose minimum per set is a hash aggregate (code-generated, partially aggregated per
    partition).  A band's key hashes its ``rows_per_band`` minima together.
    """
    n = rows_per_band * bands
    words = sets.select(id_col, F.explode("words").alias("w"))
    sig = words.groupBy(id_col).agg(*[F.min(F.xxhash64(F.lit(seed * 1_000_003 + i), F.col("w"))).alias(f"m{i}") for i in range(n)])
    band_keys = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"m{b * rows_per_band + j}") for j in range(rows_per_band)]) for b in range(bands)])
    return sig.select(id_col, F.posexplode(band_keys).alias("band", "key"))


def jaccard_near_duplicates(sets: DataFrame, id_col: str, threshold: float = 0.6, rows_per_band: int = 3, bands: int = 60, seed: int = SEED) -> DataFrame:
    """Pairs of sets within a Jaccard distance, by banded MinHash LSH and an exact check.

    Two sets become candidates when all hashes of some band agree, which happens with probability
    1 - (1 - s^r)^b for Jaccard similarity s.  With r = 3 and b = 60 a pair at distance 0.6 (s = 0.4) is
    proposed 98% of the time and a pair at s = 0.1 only 6% of the time, so unrelated sets that share
    common words are mostly never compared.  Each candidate's exact distance comes from the sets.
    """
    # The sets feed the signatures and both sides of the exact check: materialise them once, in their own
    # stage, so tokenising is not repeated or fused into the wide signature aggregate.
    sets = sets.select(id_col, "words", F.size("words").alias("n")).persist()
    sets.count()
    keys = minhash_bands(sets, id_col, rows_per_band, bands, seed).persist()
    a = keys.select(F.col(id_col).alias("id_a"), "band", "key")
    b = keys.select(F.col(id_col).alias("id_b"), "band", "key")
    cand = a.join(b, ["band", "key"]).where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()
    # Sizes alone bound the similarity (|A ∩ B| <= min, |A ∪ B| >= max), which rules out most candidates
    # before any word list is touched.
    na = sets.select(F.col(id_col).alias("id_a"), F.col("n").alias("na"))
    nb = sets.select(F.col(id_col).alias("id_b"), F.col("n").alias("nb"))
    sized = cand.join(na, "id_a").join(nb, "id_b").where(F.least("na", "nb") >= F.lit(1.0 - threshold) * F.greatest("na", "nb"))
    wa = sets.select(F.col(id_col).alias("id_a"), F.col("words").alias("wa"))
    wb = sets.select(F.col(id_col).alias("id_b"), F.col("words").alias("wb"))
    j = sized.join(wa, "id_a").join(wb, "id_b")
    inter = F.size(F.array_intersect("wa", "wb"))
    dist = F.lit(1.0) - inter / (F.col("na") + F.col("nb") - inter)
    return j.select("id_a", "id_b", dist.alias("distance")).where(F.col("distance") <= threshold)


def jaccard_lsh_near_duplicates(spark: SparkSession, tables_dir: str, threshold: float = 0.6) -> DataFrame:
    """Near-duplicate document pairs by Jaccard distance of their lower-cased word sets."""
    from kestrel.functions.text import lower_tokens

    docs = spread(read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull()).select("doc_id", "text"))
    sets = docs.select("doc_id", F.array_distinct(lower_tokens(F.col("text"))).alias("words")).where(F.size("words") > 0)
    pairs = jaccard_near_duplicates(sets, "doc_id", threshold)
    return pairs.select(F.col("id_a").alias("doc_a"), F.col("id_b").alias("doc_b"), "distance")
