"""How long it takes until something happens, with cases where it has not happened yet."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.reports import keep_report
from kestrel.plans.visits import visits
from kestrel.sources.tables import read_table


def failure_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(account_id, age, hours, failed): hours from an account's first view to its first server error or, without one, its last view."""
    seen = visits(spark, tables_dir).select(F.col("user_id").alias("account_id"), F.unix_micros("event_time").alias("at"), "status")
    per_account = seen.groupBy("account_id").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min(F.when(F.col("status") == 500, F.col("at"))).alias("error"))
    ages = read_table(spark, tables_dir, "accounts").where("age IS NOT NULL").select("account_id", "age")
    hours = (F.coalesce("error", "last") - F.col("first")) / 3_600_000_000
    return per_account.join(ages, "account_id").select("account_id", "age", hours.alias("hours"), F.col("error").isNotNull().alias("failed")).where("hours > 0")


def weibull_by_age(times: DataFrame, shares: tuple[float, ...] = (0.3, 0.6)) -> tuple[DataFrame, dict[str, float] | None]:
    """The rows with ``reached``, the hours by which each share of accounts of that age has failed, and the model.

    ln(hours) = a + b * age + s * e with e of the standard smallest-extreme-value distribution; a, b and s maximise the
    likelihood, and accounts that have not failed count as lasting longer than seen.  Without any failure the
    likelihood has no maximum: then the model is None and ``reached`` null.
    """
    times = times.persist()
    if times.where("failed").isEmpty():
        return times.withColumn("reached", F.lit(None).cast("array<double>")), None
    rows = VectorAssembler(inputCols=["age"], outputCol="features").transform(times.withColumn("censor", F.col("failed").cast("double")))
    fit = AFTSurvivalRegression(labelCol="hours", quantileProbabilities=list(shares), quantilesCol="quantiles", maxIter=1_000, tol=1e-12).fit(rows)
    model = {"a": fit.intercept, "b": float(fit.coefficients[0]), "s": fit.scale}
    return fit.transform(rows).select(*times.columns, vector_to_array("quantiles").alias("reached")), model


def time_to_first_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with the hours until they met a server error, and when 30% and 60% of accounts of their age have; reports the model."""
    rows, model = weibull_by_age(failure_times(spark, tables_dir))
    keep_report(spark, "time_to_first_failure", model or {})
    return rows.select("account_id", "hours", "failed", F.col("reached")[0].alias("q30"), F.col("reached")[1].alias("q60"))
