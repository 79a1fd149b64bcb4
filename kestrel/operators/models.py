"""Model operators: Spark ML estimators with the settings the jobs use as defaults, plus helpers that
report what a fitted model knows (coefficients, loss history, metrics) as small frames."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml import classification as C
from pyspark.ml import clustering as K
from pyspark.ml import regression as R
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import PCA
from pyspark.ml.recommendation import ALS
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42


def logistic_regression(df: DataFrame, reg: float = 0.0, elastic_net: float = 0.0, max_iter: int = 100, threshold: float = 0.5, tol: float = 1e-6):
    """Binary logistic classifier with L1/L2 penalty; ``model.summary.objectiveHistory`` is the loss history."""
    return C.LogisticRegression(regParam=reg, elasticNetParam=elastic_net, maxIter=max_iter, threshold=threshold, tol=tol).fit(df)


def multinomial_regression(df: DataFrame, reg: float = 0.3, elastic_net: float = 0.8, max_iter: int = 100):
    return C.LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=elastic_net, maxIter=max_iter).fit(df)


def linear_svm(df: DataFrame, reg: float = 0.01, max_iter: int = 100):
    return C.LinearSVC(regParam=reg, maxIter=max_iter).fit(df)


def naive_bayes(df: DataFrame, smoothing: float = 1.0):
    return C.NaiveBayes(smoothing=smoothing, modelType="multinomial").fit(df)


def tree_classifier(df: DataFrame, depth: int = 5, bins: int = 32, impurity: str = "gini"):
    return C.DecisionTreeClassifier(maxDepth=depth, maxBins=bins, impurity=impurity, seed=SEED).fit(df)


def tree_regressor(df: DataFrame, depth: int = 5, bins: int = 32):
    return R.DecisionTreeRegressor(maxDepth=depth, maxBins=bins, seed=SEED).fit(df)


def forest_classifier(df: DataFrame, trees: int = 10, subset: str = "auto", depth: int = 5):
    return C.RandomForestClassifier(numTrees=trees, featureSubsetStrategy=subset, maxDepth=depth, seed=SEED).fit(df)


def forest_regressor(df: DataFrame, trees: int = 10, subset: str = "auto", depth: int = 5):
    return R.RandomForestRegressor(numTrees=trees, featureSubsetStrategy=subset, maxDepth=depth, seed=SEED).fit(df)


def gbt_classifier(df: DataFrame, iters: int = 10, depth: int = 5):
    return C.GBTClassifier(maxIter=iters, maxDepth=depth, seed=SEED).fit(df)


def gbt_regressor(df: DataFrame, iters: int = 10, depth: int = 5):
    return R.GBTRegressor(maxIter=iters, maxDepth=depth, seed=SEED).fit(df)


def mlp_classifier(df: DataFrame, layers: list[int], max_iter: int = 100, block_size: int = 128):
    return C.MultilayerPerceptronClassifier(layers=layers, maxIter=max_iter, blockSize=block_size, seed=SEED).fit(df)


def one_vs_rest(df: DataFrame, base=None):
    return C.OneVsRest(classifier=base or C.LogisticRegression(maxIter=100, tol=1e-6)).fit(df)


def linear_regression(df: DataFrame, reg: float = 0.0, elastic_net: float = 0.0, max_iter: int = 100, tol: float = 1e-6):
    """Least squares, ridge, lasso or elastic net; ``summary`` has residuals, RMSE and R²."""
    return R.LinearRegression(regParam=reg, elasticNetParam=elastic_net, maxIter=max_iter, tol=tol).fit(df)


def glm(df: DataFrame, family: str = "gaussian", link: str = "identity", reg: float = 0.3, max_iter: int = 10):
    """Generalised linear model; ``summary`` has standard errors, t and p values, deviance and AIC."""
    return R.GeneralizedLinearRegression(family=family, link=link, regParam=reg, maxIter=max_iter).fit(df)


def isotonic_regression(df: DataFrame, increasing: bool = True):
    return R.IsotonicRegression(isotonic=increasing).fit(df)


def kmeans(df: DataFrame, k: int, max_iter: int = 20, init: str = "k-means||", seed: int = SEED):
    """Centres, assignments and ``summary.trainingCost`` (within-cluster squared error)."""
    return K.KMeans(k=k, maxIter=max_iter, initMode=init, seed=seed).fit(df)


def bisecting_kmeans(df: DataFrame, k: int, seed: int = SEED):
    return K.BisectingKMeans(k=k, seed=seed).fit(df)


def gaussian_mixture(df: DataFrame, k: int = 2, max_iter: int = 100, seed: int = SEED):
    return K.GaussianMixture(k=k, maxIter=max_iter, seed=seed).fit(df)


def power_iteration_clustering(affinity: DataFrame, k: int = 2, iters: int = 15) -> DataFrame:
    """Clusters of a weighted similarity graph ``(src, dst, weight)``, started from degrees."""
    return K.PowerIterationClustering(k=k, maxIter=iters, initMode="degree", weightCol="weight").assignClusters(affinity)


def lda(df: DataFrame, k: int, optimizer: str = "online", max_iter: int = 10, seed: int = SEED):
    """Topics from count vectors; ``logLikelihood`` and ``logPerplexity`` score the fit."""
    return K.LDA(k=k, optimizer=optimizer, maxIter=max_iter, seed=seed).fit(df)


def als_explicit(ratings: DataFrame, rank: int = 10, iters: int = 10, reg: float = 0.01, user: str = "user", item: str = "item", rating: str = "rating"):
    return ALS(rank=rank, maxIter=iters, regParam=reg, userCol=user, itemCol=item, ratingCol=rating, coldStartStrategy="drop", seed=SEED).fit(ratings)


def als_implicit(ratings: DataFrame, offset: float = 2.5, rank: int = 10, iters: int = 20, reg: float = 1.0, user: str = "user", item: str = "item", rating: str = "rating"):
    """Implicit factorisation with confidence ``rating - offset``."""
    shifted = ratings.withColumn("_pref", F.col(rating) - offset)
    return ALS(rank=rank, maxIter=iters, regParam=reg, implicitPrefs=True, userCol=user, itemCol=item, ratingCol="_pref", coldStartStrategy="drop", seed=SEED).fit(shifted)


def recommend(model, k: int = 10) -> DataFrame:
    """Top k items for every user."""
    return model.recommendForAllUsers(k)


def matrix_project(df: DataFrame, col: str, matrix: list[list[float]], out: str = "projected") -> DataFrame:
    """Multiply each array row (length d) by a small d × k matrix, in the JVM."""
    k = len(matrix[0])
    cols = [F.array(*[F.lit(float(matrix[i][j])) for i in range(len(matrix))]) for j in range(k)]
    dots = [F.aggregate(F.zip_with(F.col(col), c, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v) for c in cols]
    return df.withColumn(out, F.array(*dots))


def fit_with_params(estimator, df: DataFrame, overrides: list[dict]):
    """Fit with merged parameter overrides (later maps win)."""
    merged = {}
    for m in overrides:
        merged.update(m)
    return estimator.fit(df, merged)


def cross_validate(estimator, df: DataFrame, grid, folds: int = 2, evaluator=None, seed: int = SEED):
    """Grid search by mean fold score (ROC AUC by default), then refit on all rows."""
    return CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator or BinaryClassificationEvaluator(), numFolds=folds, seed=seed).fit(df)


def train_validation_split(estimator, df: DataFrame, grid, ratio: float = 0.8, evaluator=None, seed: int = SEED):
    return TrainValidationSplit(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator or RegressionEvaluator(), trainRatio=ratio, seed=seed).fit(df)


def param_grid(pairs: list[tuple]) -> list:
    """A grid from ``[(param, values), ...]``."""
    b = ParamGridBuilder()
    for p, values in pairs:
        b = b.addGrid(p, values)
    return b.build()


def save_load_model(model, path: str):
    """Persist a fitted model (or an unfitted pipeline) and load it back."""
    model.write().overwrite().save(path)
    return type(model).load(path)


def clamp01(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))
