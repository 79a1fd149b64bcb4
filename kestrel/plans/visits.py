"""Click-stream jobs over ``page_visits`` read as a table.

A visit can be redelivered; its first arrival (smallest ``ingest_time``) is the view.  Per-visit
deduplication is a ``min_by`` hash aggregate on ``visit_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.stats import chi_square_sf, kolmogorov_sf
from kestrel.functions.text import week_start
from kestrel.operators.relational import first_by, top_k_per_group, with_row_index
from kestrel.operators.sampling import exact_stratified_sample
from kestrel.sources.tables import read_table

VISIT_COLUMNS = ["visit_id", "event_time", "ingest_time", "url", "status", "zip_code", "user_id"]


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit: its first arrival."""
    return first_by(read_table(spark, tables_dir, "page_visits").select(*VISIT_COLUMNS), ["visit_id"], "ingest_time")


_FIRST_SQL = """(SELECT visit_id, arg_min(event_time, ingest_time) AS event_time, arg_min(url, ingest_time) AS url,
  arg_min(status, ingest_time) AS status, arg_min(zip_code, ingest_time) AS zip_code,
  arg_min(user_id, ingest_time) AS user_id FROM page_visits GROUP BY visit_id)"""


def account_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account with its number of distinct visits, 0 when none."""
    acc = read_table(spark, tables_dir, "accounts").select("account_id", "username")
    pv = read_table(spark, tables_dir, "page_visits").select("visit_id", "user_id").where(F.col("user_id").isNotNull())
    per_user = pv.groupBy(F.col("user_id").alias("account_id")).agg(F.count_distinct("visit_id").alias("visits"))
    return acc.join(per_user, "account_id", "left").select("account_id", "username", F.coalesce("visits", F.lit(0)).alias("visits"))


ACCOUNT_VISIT_COUNTS_SQL = """
SELECT a.account_id, a.username, coalesce(v.visits, 0) AS visits FROM accounts a
LEFT JOIN (SELECT user_id, count(DISTINCT visit_id) AS visits FROM page_visits GROUP BY user_id) v ON v.user_id = a.account_id
"""


def top_pages_per_zip(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Three most-viewed pages per zip code (null zip is a group), ties by url."""
    first = first_by(read_table(spark, tables_dir, "page_visits").select("visit_id", "ingest_time", "zip_code", "url"), ["visit_id"], "ingest_time")
    counts = first.groupBy("zip_code", "url").agg(F.count(F.lit(1)).alias("views"))
    top = top_k_per_group(counts, ["zip_code"], [F.desc("views"), F.asc("url")], k)
    return top.select("zip_code", F.col("position").cast("int").alias("position"), "url", "views")


TOP_PAGES_PER_ZIP_SQL = f"""
SELECT zip_code, position::INTEGER AS position, url, views FROM (
  SELECT zip_code, url, views, row_number() OVER (PARTITION BY zip_code ORDER BY views DESC, url) AS position
  FROM (SELECT zip_code, url, count(*) AS views FROM {_FIRST_SQL} GROUP BY 1, 2)
) WHERE position <= 3
"""


def visits_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive 0-based index of every distinct visit in (event_time, visit_id) order."""
    v = visits(spark, tables_dir).select("visit_id", "event_time")
    return with_row_index(v, ["event_time", "visit_id"]).select("visit_id", "event_time", "row_index")


VISITS_ROW_INDEX_SQL = f"""
SELECT visit_id, event_time, (row_number() OVER (ORDER BY event_time, visit_id) - 1) AS row_index FROM {_FIRST_SQL}
"""


def week_start_of_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = visits(spark, tables_dir)
    return v.select("visit_id", "event_time", week_start(F.col("event_time")).alias("week_start"))


WEEK_START_OF_VISITS_SQL = f"""
SELECT visit_id, event_time, strftime(date_trunc('week', event_time), '%Y-%m-%d 00:00:00') AS week_start FROM {_FIRST_SQL}
"""


def chi_square_status_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kestrel.plans.listings import chi_square_independence

    v = visits(spark, tables_dir).select("url", F.col("status").cast("string").alias("status"))
    return chi_square_independence(v, "url", "status")


CHI_SQUARE_STATUS_BY_URL_SQL = f"""
WITH v AS {_FIRST_SQL}, u AS (SELECT DISTINCT url FROM v), s AS (SELECT DISTINCT status FROM v),
cells AS (SELECT u.url, s.status, (SELECT count(*) FROM v WHERE v.url = u.url AND v.status = s.status) AS o FROM u, s),
r AS (SELECT url, sum(o) AS ra FROM cells GROUP BY url), c AS (SELECT status, sum(o) AS cb FROM cells GROUP BY status),
n AS (SELECT sum(o) AS n FROM cells)
SELECT sum((o - ra * cb / n) ^ 2 / (ra * cb / n)) AS statistic,
       (((SELECT count(*) FROM u) - 1) * ((SELECT count(*) FROM s) - 1))::INTEGER AS dof
FROM cells JOIN r USING (url) JOIN c USING (status), n
"""


def goodness_of_fit_uniform(df: DataFrame, col: str) -> DataFrame:
    """Chi-square goodness of fit of category counts against equal shares."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("o")).persist()
    tot = counts.agg(F.sum("o").alias("n"), F.count(F.lit(1)).alias("k")).first()
    e = F.lit(tot.n / tot.k)
    res = counts.agg(F.sum((F.col("o") - e) ** 2 / e).alias("statistic"))
    res = res.select("statistic", F.lit(tot.k - 1).cast("int").alias("dof"))
    return res.withColumn("pvalue", chi_square_sf(F.col("statistic"), F.col("dof")))


def chi_square_uniform_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goodness_of_fit_uniform(visits(spark, tables_dir).select("url"), "url")


def ks_uniform(df: DataFrame, col: str) -> DataFrame:
    """One-sample Kolmogorov-Smirnov statistic of values in [0, 1) against the uniform distribution.

    D = max over sorted positions i (0-based) of max((i + 1) / n - x_i, x_i - i / n); positions come from
    the range-partitioned row index, so no single task sorts everything.
    """
    ranked = with_row_index(df.select(col), [col], "_i")
    n = F.lit(float(ranked.count()))
    x = F.col(col)
    d = F.greatest((F.col("_i") + 1) / n - x, x - F.col("_i") / n)
    res = ranked.agg(F.max(d).alias("statistic"))
    return res.select("statistic", kolmogorov_sf(F.sqrt(n) * F.col("statistic")).alias("pvalue"))


def ks_test_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = visits(spark, tables_dir)
    secs = F.unix_micros("event_time") % F.lit(86_400_000_000)
    x = (secs / F.lit(86_400_000_000.0)).alias("x")
    return ks_uniform(v.select(x), "x")


def multilabel_url_metrics(spark: SparkSession, tables_dir: str, split_day: str = "2025-11-10", first_day: str = "2025-11-03", last_day: str = "2025-11-16") -> DataFrame:
    """Multi-label measures of each user's second-week pages predicted by their first-week pages."""
    v = visits(spark, tables_dir).where(F.col("user_id").isNotNull())
    day = F.to_date("event_time")
    in_a = (day >= F.lit(first_day)) & (day < F.lit(split_day))
    in_b = (day >= F.lit(split_day)) & (day <= F.lit(last_day))
    # One row per (user, url) first, so a very active user holds at most one entry per page.
    pages = v.groupBy("user_id", "url").agg(F.max(in_a).alias("a"), F.max(in_b).alias("b"))
    per_user = pages.groupBy("user_id").agg(
        F.collect_list(F.when(F.col("a"), F.col("url"))).alias("pred"),
        F.collect_list(F.when(F.col("b"), F.col("url"))).alias("act"),
    ).where((F.size("pred") > 0) | (F.size("act") > 0))
    n_labels = read_table(spark, tables_dir, "page_visits").agg(F.count_distinct("url")).first()[0]
    inter = F.size(F.array_intersect("pred", "act"))
    union = F.size(F.array_union("pred", "act"))
    sp, sa = F.size("pred"), F.size("act")

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    m = per_user.agg(
        F.avg(F.when(F.array_sort("pred") == F.array_sort("act"), 1.0).otherwise(0.0)).alias("subset_accuracy"),
        (F.sum(sp + sa - 2 * inter) / (F.count(F.lit(1)) * F.lit(n_labels))).alias("hamming_loss"),
        F.sum(inter).alias("tp"),
        F.sum(sp).alias("np"),
        F.sum(sa).alias("na"),
        F.avg(ratio(inter, sp)).alias("precision"),
        F.avg(ratio(inter, sa)).alias("recall"),
        F.avg(ratio(2 * inter, sp + sa)).alias("f1"),
        F.avg(ratio(inter, union)).alias("accuracy"),
    )
    mp = ratio(F.col("tp"), F.col("np"))
    mr = ratio(F.col("tp"), F.col("na"))
    m = m.select("*", mp.alias("micro_precision"), mr.alias("micro_recall"), ratio(2 * F.col("tp"), F.col("np") + F.col("na")).alias("micro_f1"))
    names = ["subset_accuracy", "hamming_loss", "micro_precision", "micro_recall", "micro_f1", "precision", "recall", "f1", "accuracy"]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]))
    return m.select(stacked.alias("s")).select("s.*")


MULTILABEL_URL_METRICS_SQL = f"""
WITH v AS (SELECT * FROM {_FIRST_SQL} WHERE user_id IS NOT NULL),
L AS (SELECT count(DISTINCT url) AS L FROM page_visits),
u AS (SELECT user_id,
        coalesce(list_distinct(list(url) FILTER (WHERE event_time::DATE BETWEEN DATE '2025-11-03' AND DATE '2025-11-09')), []) AS pred,
        coalesce(list_distinct(list(url) FILTER (WHERE event_time::DATE BETWEEN DATE '2025-11-10' AND DATE '2025-11-16')), []) AS act
      FROM v GROUP BY user_id),
x AS (SELECT len(pred) AS sp, len(act) AS sa, len(list_intersect(pred, act)) AS i,
        len(list_distinct(list_concat(pred, act))) AS un, list_sort(pred) = list_sort(act) AS same FROM u WHERE len(pred) > 0 OR len(act) > 0),
m AS (SELECT avg(CASE WHEN same THEN 1.0 ELSE 0.0 END) AS subset_accuracy,
        sum(sp + sa - 2 * i) / (count(*) * (SELECT L FROM L)) AS hamming_loss,
        CASE WHEN sum(sp) > 0 THEN sum(i) / sum(sp) ELSE 0.0 END AS micro_precision,
        CASE WHEN sum(sa) > 0 THEN sum(i) / sum(sa) ELSE 0.0 END AS micro_recall,
        CASE WHEN sum(sp + sa) > 0 THEN 2.0 * sum(i) / sum(sp + sa) ELSE 0.0 END AS micro_f1,
        avg(CASE WHEN sp > 0 THEN i / sp ELSE 0.0 END) AS precision,
        avg(CASE WHEN sa > 0 THEN i / sa ELSE 0.0 END) AS recall,
        avg(CASE WHEN sp + sa > 0 THEN 2.0 * i / (sp + sa) ELSE 0.0 END) AS f1,
        avg(CASE WHEN un > 0 THEN i / un ELSE 0.0 END) AS accuracy FROM x)
SELECT metric, value::DOUBLE AS value FROM m UNPIVOT (value FOR metric IN
  (subset_accuracy, hamming_loss, micro_precision, micro_recall, micro_f1, precision, recall, f1, accuracy))
"""


def visitor_panel(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Everything that a tenth of the visitors viewed, rounded down; each visitor is as likely, however much it views."""
    views = read_table(spark, tables_dir, "page_visits").select(*VISIT_COLUMNS)
    visitors = views.where("user_id IS NOT NULL").select("user_id").distinct().withColumn("all", F.lit(0))
    panel = exact_stratified_sample(visitors, "all", fraction, seed, rounded=F.floor).select("user_id")
    return views.join(panel, "user_id", "left_semi").select(*VISIT_COLUMNS)
