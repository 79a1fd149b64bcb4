"""Click-stream streaming jobs over ``page_visits`` read as a stream in ingest order.

A visit can be delivered several times, and its first arrival counts, whichever batch brings it.  Each micro-batch
therefore stores one row for each visit it brought, and nothing else is written again.  Results are read from the
stored views: the first arrival of each visit, then event-time windows, so late views count and nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.stats import t_two_sided_p
from kestrel.operators.relational import first_by
from kestrel.session import run_dir
from kestrel.sources.tables import read_table
from kestrel.streaming.runner import all_batches, batch_writer, latest_batch, run, table_stream

VIEWS = "visit_id long, event_time timestamp, ingest_time timestamp, url string, status int, zip_code int, user_id long"


def stored_views(spark: SparkSession, tables_dir: str, out: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """First arrivals of all visits streamed so far, with the ``batch`` that brought them."""
    stream = table_stream(spark, tables_dir, "page_visits", files_per_trigger).select(*[c.split()[0] for c in VIEWS.split(", ")])
    store = batch_writer(out, lambda views, batch: first_by(views, ["visit_id"], "ingest_time").withColumn("batch", F.lit(batch).cast("long")))
    run(stream.writeStream.foreachBatch(store), checkpoint)
    return first_by(all_batches(spark, out, f"{VIEWS}, batch long"), ["visit_id"], "ingest_time")


def windowed(views: DataFrame, size: str, slide: str) -> DataFrame:
    """Views once for each window [start, end) that holds their event time."""
    cut = views.withColumn("w", F.window("event_time", size, slide))
    return cut.select("*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).drop("w")


def url_counts_sliding(spark, tables_dir, out, checkpoint, size="10 seconds", slide="2 seconds", files_per_trigger=1) -> DataFrame:
    views = windowed(stored_views(spark, tables_dir, out, checkpoint, files_per_trigger), size, slide)
    return views.groupBy("window_start", "window_end", "url").agg(F.count(F.lit(1)).alias("views"))


def page_view_url_counts_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per URL in 10-second event-time windows sliding every 2 seconds."""
    base = run_dir(spark, "url_counts_sliding")
    return url_counts_sliding(spark, tables_dir, f"{base}/out", f"{base}/checkpoint")


def error_rate_by_zip(spark, tables_dir, out, checkpoint, size="30 seconds", slide="2 seconds", alert=0.05, files_per_trigger=1) -> DataFrame:
    views = windowed(stored_views(spark, tables_dir, out, checkpoint, files_per_trigger), size, slide)
    rates = views.groupBy("window_start", "window_end", "zip_code").agg(F.count(F.lit(1)).alias("views"), F.count_if(F.col("status") != 200).alias("errors"))
    rate = F.col("errors").cast("double") / F.col("views").cast("double")
    return rates.withColumns({"error_rate": rate, "alert": rate > F.lit(alert)})


def page_view_error_rate_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of non-200 views per zip code in 30-second windows sliding every 2 seconds, flagged above 5%."""
    base = run_dir(spark, "error_rate_by_zip")
    return error_rate_by_zip(spark, tables_dir, f"{base}/out", f"{base}/checkpoint")


def active_users(spark, tables_dir, out, checkpoint, size="15 seconds", slide="2 seconds", files_per_trigger=1) -> DataFrame:
    """Exact number of distinct users in each window; users are counted once before windows are."""
    views = windowed(stored_views(spark, tables_dir, out, checkpoint, files_per_trigger), size, slide)
    users = views.select("window_start", "window_end", "user_id").distinct()
    return users.groupBy("window_start", "window_end").agg(F.count("user_id").alias("active_users"))


def page_view_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "active_users")
    return active_users(spark, tables_dir, f"{base}/out", f"{base}/checkpoint")


def running_url_counts(spark, tables_dir, out, checkpoint, files_per_trigger=1) -> DataFrame:
    """Streaming state keeps the first arrival of each visit; every trigger counts and writes all of them."""
    stream = table_stream(spark, tables_dir, "page_visits", files_per_trigger)
    first = stream.groupBy("visit_id").agg(F.min_by("url", "ingest_time").alias("url"))
    count = batch_writer(out, lambda visits, _: visits.groupBy("url").agg(F.count(F.lit(1)).alias("views")))
    run(first.writeStream.outputMode("complete").foreachBatch(count), checkpoint)
    return latest_batch(spark, out)


def page_view_running_url_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running views per URL; the whole table is re-emitted on every trigger (complete mode)."""
    base = run_dir(spark, "running_url_counts")
    return running_url_counts(spark, tables_dir, f"{base}/out", f"{base}/checkpoint", files_per_trigger=None)


def user_enrich(spark, tables_dir, out, checkpoint, files_per_trigger=1) -> DataFrame:
    """First-arrival views with the name of their account; views of unknown accounts give no row."""
    accounts = read_table(spark, tables_dir, "accounts").select(F.col("account_id").alias("user_id"), "username")
    views = stored_views(spark, tables_dir, out, checkpoint, files_per_trigger)
    return views.join(accounts, "user_id").select("visit_id", "event_time", "url", "user_id", "username")


def page_view_user_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "user_enrich")
    return user_enrich(spark, tables_dir, f"{base}/out", f"{base}/checkpoint")


def welch_from_groups(groups: DataFrame) -> DataFrame:
    """Welch's t-test (even minus odd) from per-group n, sum and sum of squares."""
    g = groups.agg(*[
        F.max(F.when(F.col("grp") == name, F.col(c))).alias(f"{c}_{name}")
        for name in ("even", "odd") for c in ("n", "s", "ss")
    ])
    def stats(name):
        n, s, ss = F.col(f"n_{name}").cast("double"), F.col(f"s_{name}"), F.col(f"ss_{name}")
        mean = s / n
        var = (ss - n * mean * mean) / (n - 1)
        return n, mean, var
    n1, m1, v1 = stats("even")
    n2, m2, v2 = stats("odd")
    se2 = v1 / n1 + v2 / n2
    t = (m1 - m2) / F.sqrt(se2)
    df = se2 * se2 / ((v1 / n1) ** 2 / (n1 - 1) + (v2 / n2) ** 2 / (n2 - 1))
    out = g.select(m1.alias("mean_even"), m2.alias("mean_odd"), t.alias("t"), df.alias("df"))
    return out.withColumn("pvalue", t_two_sided_p(F.col("t"), F.col("df")))


def ab_test(spark, tables_dir, out, checkpoint, peace: int = 0, window: int = 0, files_per_trigger=1) -> DataFrame:
    """Welch t-test of the success rate of even against odd users over the stream.

    A view belongs to the batch that brought its first arrival.  The test takes all batches by default, leaves out
    the first ``peace`` ones, and takes only the last ``window`` ones when ``window`` is positive.
    """
    views = stored_views(spark, tables_dir, out, checkpoint, files_per_trigger).where((F.col("batch") >= peace) & F.col("user_id").isNotNull())
    x = F.when(F.col("status") == 200, 1.0).otherwise(0.0)
    group = F.when(F.col("user_id") % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    if window > 0:
        last = views.agg(F.max("batch")).first()[0]
        views = views.where(F.col("batch") > F.lit(last) - window)
    return welch_from_groups(views.groupBy(group.alias("grp")).agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("s"), F.sum(x * x).alias("ss")))


def streaming_ab_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running Welch t-test of the success rate of views between even and odd users, over all history."""
    base = run_dir(spark, "ab_test")
    return ab_test(spark, tables_dir, f"{base}/out", f"{base}/checkpoint")


def _windows_sql(size_s: int, slide_s: int) -> str:
    """Every (start, end) window of ``size_s`` seconds sliding by ``slide_s`` that contains event_time."""
    n = -(-size_s // slide_s)
    return (
        f"(SELECT v.*, to_timestamp(b / 1e6) AS window_start, to_timestamp((b + {size_s * 1_000_000}) / 1e6) AS window_end FROM "
        f"(SELECT v.*, unnest(list_transform(range(0, {n}), lambda j: (floor(epoch_us(event_time) / {slide_s * 1_000_000}) - j) * {slide_s * 1_000_000})) AS b FROM views v) v "
        f"WHERE epoch_us(event_time) < b + {size_s * 1_000_000})"
    )


_VIEWS_SQL = "WITH views AS (SELECT * FROM page_visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY ingest_time) = 1)"

PAGE_VIEW_URL_COUNTS_SLIDING_SQL = f"""{_VIEWS_SQL}
SELECT window_start, window_end, url, count(*) AS views FROM {_windows_sql(10, 2)} GROUP BY 1, 2, 3
"""

PAGE_VIEW_ERROR_RATE_BY_ZIP_SQL = f"""{_VIEWS_SQL}
SELECT window_start, window_end, zip_code, count(*) AS views, count(*) FILTER (WHERE status <> 200) AS errors,
  (count(*) FILTER (WHERE status <> 200))::DOUBLE / count(*) AS error_rate,
  (count(*) FILTER (WHERE status <> 200))::DOUBLE / count(*) > 0.05 AS alert
FROM {_windows_sql(30, 2)} GROUP BY 1, 2, 3
"""

PAGE_VIEW_ACTIVE_USERS_SQL = f"""{_VIEWS_SQL}
SELECT window_start, window_end, count(DISTINCT user_id) AS active_users FROM {_windows_sql(15, 2)} GROUP BY 1, 2
"""

PAGE_VIEW_RUNNING_URL_COUNTS_SQL = f"{_VIEWS_SQL} SELECT url, count(*) AS views FROM views GROUP BY url"

PAGE_VIEW_USER_ENRICH_SQL = f"""{_VIEWS_SQL}
SELECT v.visit_id, v.event_time, v.url, v.user_id, a.username FROM views v JOIN accounts a ON a.account_id = v.user_id
"""

STREAMING_AB_TEST_SQL = f"""{_VIEWS_SQL},
g AS (SELECT CASE WHEN user_id % 2 = 0 THEN 'even' ELSE 'odd' END AS grp, CASE WHEN status = 200 THEN 1.0 ELSE 0.0 END AS x
      FROM views WHERE user_id IS NOT NULL),
s AS (SELECT avg(x) FILTER (WHERE grp = 'even') AS m1, avg(x) FILTER (WHERE grp = 'odd') AS m2,
        var_samp(x) FILTER (WHERE grp = 'even') AS v1, var_samp(x) FILTER (WHERE grp = 'odd') AS v2,
        count(*) FILTER (WHERE grp = 'even') AS n1, count(*) FILTER (WHERE grp = 'odd') AS n2 FROM g)
SELECT m1 AS mean_even, m2 AS mean_odd, (m1 - m2) / sqrt(v1 / n1 + v2 / n2) AS t,
  (v1 / n1 + v2 / n2) ^ 2 / ((v1 / n1) ^ 2 / (n1 - 1) + (v2 / n2) ^ 2 / (n2 - 1)) AS df FROM s
"""


BATCH_LOG_SCHEMA = "batch bigint, events bigint, first_ingest timestamp, last_ingest timestamp"


def arrivals(batch: DataFrame, batch_id: int) -> DataFrame:
    """One row about a batch, none about an empty one."""
    seen = batch.agg(F.count(F.lit(1)).alias("events"), F.min("ingest_time").alias("first_ingest"), F.max("ingest_time").alias("last_ingest"))
    return seen.where("events > 0").select(F.lit(batch_id).cast("long").alias("batch"), "events", "first_ingest", "last_ingest")


def batch_log_job(spark, tables_dir, out, checkpoint, files_per_trigger=1) -> DataFrame:
    """How many page views each batch brought; written with the batch, so a replay replaces its row and none is lost or repeated."""
    views = table_stream(spark, tables_dir, "page_visits", files_per_trigger).select("ingest_time")
    run(views.writeStream.foreachBatch(batch_writer(out, arrivals)), checkpoint)
    return all_batches(spark, out, BATCH_LOG_SCHEMA)


def visit_stream_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "visit_batches")
    return batch_log_job(spark, tables_dir, f"{base}/log", f"{base}/checkpoint")
