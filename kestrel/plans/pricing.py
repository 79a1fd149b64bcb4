"""Listing-price models (table ``houses``): least squares, a penalised GLM, tree ensembles, isotonic fit
and penalty selection on a hold-out.  All estimators are Spark ML's distributed implementations."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml import regression as R
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import PCA, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.reports import keep_report
from kestrel.operators.sampling import random_split_parts
from kestrel.sources.tables import read_table

FEATURES = ["bedrooms", "bathrooms", "size"]
TERMS = ["intercept"] + FEATURES
SEED = 42


def regression_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with a known bathroom count, features assembled, label = price."""
    h = read_table(spark, tables_dir, "houses").where(F.col("bathrooms").isNotNull())
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(h).withColumn("label", F.col("price"))


def _terms(spark: SparkSession, intercept: float, coefficients) -> DataFrame:
    values = [float(intercept)] + [float(c) for c in coefficients]
    return spark.createDataFrame(list(zip(TERMS, values)), "term string, coefficient double")


def linear_fit(spark: SparkSession, tables_dir: str, reg: float = 0.0, elastic_net: float = 0.0):
    lr = R.LinearRegression(regParam=reg, elasticNetParam=elastic_net, solver="normal" if elastic_net == 0 else "auto")
    return lr.fit(regression_rows(spark, tables_dir))


def house_price_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary least squares of price on bedrooms, bathrooms and size.  The report has the errors and the residuals' quartiles."""
    m = linear_fit(spark, tables_dir)
    residuals = m.summary.residuals.agg(F.expr("percentile_approx(residuals, array(0.0, 0.25, 0.5, 0.75, 1.0), 10000)")).first()[0]
    keep_report(spark, "house_price_linear", {"rmse": m.summary.rootMeanSquaredError, "r2": m.summary.r2, "residual_quartiles": residuals})
    return _terms(spark, m.intercept, m.coefficients)


def glm_fit(spark: SparkSession, tables_dir: str, reg: float = 0.3):
    glm = R.GeneralizedLinearRegression(family="gaussian", link="identity", regParam=reg, maxIter=10, fitIntercept=True)
    return glm.fit(regression_rows(spark, tables_dir))


def house_price_glm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian identity-link GLM with ridge penalty 0.3; the report has its deviance, that of the mean alone, and the AIC."""
    m = glm_fit(spark, tables_dir)
    keep_report(spark, "house_price_glm", {"deviance": m.summary.deviance, "null_deviance": m.summary.nullDeviance, "aic": m.summary.aic})
    return _terms(spark, m.intercept, m.coefficients)


def house_price_tree_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test RMSE of a depth-5 tree, a 10-tree forest and 10 rounds of boosted trees.

    ``status`` is indexed as a category (the indexer's nominal metadata makes the trees split it as one).
    """
    h = read_table(spark, tables_dir, "houses").where(F.col("bathrooms").isNotNull())
    prep = Pipeline(stages=[
        StringIndexer(inputCol="status", outputCol="status_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES + ["status_idx"], outputCol="features"),
    ]).fit(h)
    data = prep.transform(h).withColumn("label", F.col("price")).select("features", "label").persist()
    train, test = data.randomSplit([0.7, 0.3], SEED)
    models = {
        "tree": R.DecisionTreeRegressor(maxDepth=5, maxBins=32, seed=SEED),
        "forest": R.RandomForestRegressor(numTrees=10, maxDepth=5, seed=SEED),
        "boosted": R.GBTRegressor(maxIter=10, maxDepth=5, lossType="squared", seed=SEED),
    }
    ev = RegressionEvaluator(metricName="rmse")
    rows = []
    for name, est in models.items():
        m = est.fit(train)
        rows.append((name, float(ev.evaluate(m.transform(train))), float(ev.evaluate(m.transform(test)))))
    data.unpersist()
    return spark.createDataFrame(rows, "model string, train_rmse double, test_rmse double")


def isotonic_price_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-decreasing least-squares fit of price on size, one row per distinct size."""
    # the estimator merges its parts on the driver, so it gets one weighted row for each size
    h = read_table(spark, tables_dir, "houses").groupBy("size").agg(F.avg("price").cast("double").alias("label"), F.count("price").cast("double").alias("weight"))
    sizes = h.withColumn("features", F.col("size").cast("double"))
    model = R.IsotonicRegression(isotonic=True, featuresCol="features", weightCol="weight").fit(sizes)
    return model.transform(sizes).select("size", F.col("prediction").alias("fitted"))


def price_penalty_search(spark: SparkSession, tables_dir: str):
    """Train-validation split over 12 penalty settings (2 strengths × intercept on/off × 3 mixes).

    The fitted ``TrainValidationSplitModel`` carries ``validationMetrics`` (RMSE per setting, grid order)
    and ``bestModel`` refitted on all rows.
    """
    lr = R.LinearRegression()
    grid = (
        ParamGridBuilder()
        .addGrid(lr.regParam, [0.1, 0.01])
        .addGrid(lr.fitIntercept, [True, False])
        .addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0])
        .build()
    )
    tvs = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="rmse"), trainRatio=0.8, seed=SEED)
    return tvs.fit(regression_rows(spark, tables_dir))


def train_validation_split_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the best of 12 settings; the report has the error of each and which one was chosen."""
    model = price_penalty_search(spark, tables_dir)
    settings = [{p.name: v for p, v in setting.items()} for setting in model.getEstimatorParamMaps()]
    chosen = settings[min(range(len(settings)), key=model.validationMetrics.__getitem__)]
    keep_report(spark, "price_penalties", {"settings": settings, "rmse": model.validationMetrics, "chosen": chosen})
    return model.transform(regression_rows(spark, tables_dir)).select("mls", "price", "prediction")


def component_regression(rows: DataFrame, features: list[str], label: str, components: int, test_fraction: float = 0.4, seed: int = SEED) -> DataFrame:
    """(model, features, train_mse, test_mse): least squares on all standardised features and on their first principal components.

    Both models use the same split, which depends on the rows' values alone.  Without rows for training or for the test
    the result is empty.
    """
    split = random_split_parts(rows.select(*features, F.col(label).cast("double").alias("label")), test_fraction, seed)
    reduced = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="all", withMean=True),
        PCA(k=components, inputCol="all", outputCol="component"),
    ])
    results = "model string, features int, train_mse double, test_mse double"
    if split.select("part").distinct().count() < 2:
        return rows.sparkSession.createDataFrame([], results)
    points = reduced.fit(split).transform(split).select("part", "label", "all", "component").persist()
    out = []
    for model, size in (("all", len(features)), ("component", components)):
        fit = R.LinearRegression(featuresCol=model, solver="normal").fit(points.where("part = 'train'"))
        errors = fit.transform(points).groupBy("part").agg(F.avg((F.col("prediction") - F.col("label")) ** 2).alias("mse")).collect()
        mse = {r.part: r.mse for r in errors}
        out.append((model, size, mse["train"], mse["test"]))
    points.unpersist()
    return rows.sparkSession.createDataFrame(out, results)


def house_price_component_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a price regression loses when it gets the main component of the size attributes instead of all of them."""
    rows = read_table(spark, tables_dir, "houses").where("bathrooms IS NOT NULL")
    return component_regression(rows, FEATURES, "price", components=len(FEATURES) // 2)
