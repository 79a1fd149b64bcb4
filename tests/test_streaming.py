"""Streaming jobs: equal to the batch answer, over several micro-batches, and after a stop and restart."""

import os
import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from kestrel.operators.vectors import clean_points
from kestrel.plans import text
from kestrel.streaming import learners, runner, visits
from kestrel.streaming import text as stext
from tests.oracle import assert_same, spark_rows


@pytest.fixture(scope="module")
def split_tables(tmp_path_factory, sf):
    """The tables with each streamed one cut into three files, in arrival order."""
    root = tmp_path_factory.mktemp("split")
    order = {"page_visits": "ingest_time", "pm_files": "received_at", "profile_messages": "offset", "weblog_lines": "line_no",
             "documents": "doc_id", "embeddings": "vec_id", "houses": "mls"}
    for name in os.listdir(sf):
        table = name.removesuffix(".parquet")
        if table in order:
            t = pq.read_table(os.path.join(sf, name)).to_pandas()
            t = t.sort_values(order[table], kind="stable")
            os.makedirs(root / name)
            for i, part in enumerate(np.array_split(np.arange(len(t)), 3)):
                pq.write_table(pq.read_table(os.path.join(sf, name)).take(t.index.values[part]), root / name / f"part-{i}.parquet")
        else:
            shutil.copy(os.path.join(sf, name), root / name)
    return str(root)


def run_paths(tmp_path):
    return str(tmp_path / "out"), str(tmp_path / "ck")


CASES = [
    (visits.url_counts_sliding, visits.PAGE_VIEW_URL_COUNTS_SLIDING_SQL),
    (visits.error_rate_by_zip, visits.PAGE_VIEW_ERROR_RATE_BY_ZIP_SQL),
    (visits.active_users, visits.PAGE_VIEW_ACTIVE_USERS_SQL),
    (visits.running_url_counts, visits.PAGE_VIEW_RUNNING_URL_COUNTS_SQL),
    (visits.user_enrich, visits.PAGE_VIEW_USER_ENRICH_SQL),
    (stext.stateful_counts, stext.STATEFUL_WORD_COUNTS_SQL),
    (stext.grep_by_file, stext.STREAM_GREP_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_sql(spark, split_tables, sf, tmp_path, job, sql):
    out, ck = run_paths(tmp_path)
    assert_same(job(spark, split_tables, out, ck), sf, sql)


def test_restart_changes_nothing(spark, split_tables, sf, tmp_path):
    out, ck = run_paths(tmp_path)
    first = spark_rows(visits.running_url_counts(spark, split_tables, out, ck, files_per_trigger=1))
    again = spark_rows(visits.running_url_counts(spark, split_tables, out, ck, files_per_trigger=1))
    assert first == again


def test_recoverable_counts_with_restart(spark, split_tables, sf, tmp_path):
    out, ck = run_paths(tmp_path)
    counts, dropped = stext.recoverable_word_counts(spark, split_tables, out, ck)
    assert_same(counts, sf, stext.STREAM_RECOVERABLE_WORD_COUNTS_SQL)
    counts2, dropped2 = stext.recoverable_word_counts(spark, split_tables, out, ck)
    assert dropped == dropped2
    wc = {r.word: r["count"] for r in text.word_count(spark, sf).collect()}
    assert dropped == sum(wc.get(w, 0) for w in ["a", "b", "c"])
    assert spark_rows(counts) == spark_rows(counts2)


def test_ab_test_matches_sql(spark, split_tables, sf, tmp_path):
    from tests.oracle import duck

    out, ck = run_paths(tmp_path)
    got = visits.ab_test(spark, split_tables, out, ck).collect()[0]
    want = duck(sf, visits.STREAMING_AB_TEST_SQL).iloc[0]
    for c in ["mean_even", "mean_odd", "t", "df"]:
        assert got[c] == pytest.approx(want[c], rel=1e-9)
    assert 0 <= got.pvalue <= 1
    # Skipping the first of three batches changes the sample; the last two batches equal a window of two.
    skipped = visits.ab_test(spark, split_tables, out, ck, peace=1).collect()[0]
    windowed = visits.ab_test(spark, split_tables, out, ck, window=2).collect()[0]
    assert skipped.t == pytest.approx(windowed.t, rel=1e-12) and skipped.t != pytest.approx(got.t, rel=1e-12)


def test_streaming_kmeans_one_batch_is_one_lloyd_step(spark, sf, tmp_path):
    out, ck = run_paths(tmp_path)
    model = str(tmp_path / "m")
    got = learners.streaming_kmeans_job(spark, sf, out, model, ck).toPandas()
    assert set(got.cluster) <= set(range(10))
    e = pd.read_parquet(f"{sf}/embeddings.parquet")
    e = e[e.embedding.notna()]
    X = np.stack(e.embedding.values).astype(np.float32).astype(np.float64)
    ids = e.vec_id.values
    c0 = np.array(learners.start_centres(clean_points(spark.read.parquet(f"{sf}/embeddings.parquet")).where("vec_id % 2 = 0"), 10))
    train = X[ids % 2 == 0]
    assert len(c0) == 10 and all((train == c).all(1).any() for c in c0)
    a = ((train[:, None] - c0[None]) ** 2).sum(-1).argmin(1)
    step = np.array([train[a == i].mean(0) if (a == i).any() else c0[i] for i in range(10)])
    stored = spark.read.parquet(f"{model}/batch_id=0").orderBy("idx").toPandas()
    assert np.allclose(np.stack(stored.v.values), step, atol=1e-9)
    test = X[ids % 2 == 1]
    want = ((test[:, None] - step[None]) ** 2).sum(-1).argmin(1)
    assert (got.set_index("vec_id").loc[ids[ids % 2 == 1]].cluster.values == want).all()
    assert got.cluster.nunique() > 5


def test_first_arrival_counts_in_any_order(spark, odd, tmp_path):
    """The odd rows hold redeliveries that differ; here the latest deliveries come in the first batch."""
    rows = pq.read_table(os.path.join(odd, "page_visits.parquet"))
    order = rows.to_pandas().sort_values("ingest_time", ascending=False, kind="stable").index.values
    os.makedirs(tmp_path / "t" / "page_visits.parquet")
    for i, part in enumerate(np.array_split(order, 3)):
        pq.write_table(rows.take(part), tmp_path / "t" / "page_visits.parquet" / f"part-{i}.parquet")
    shutil.copy(os.path.join(odd, "accounts.parquet"), tmp_path / "t")
    for job, sql in CASES[:5]:
        for folder in (odd, str(tmp_path / "t")):
            out = tmp_path / f"{job.__name__}-{os.path.basename(folder)}"
            assert_same(job(spark, folder, str(out / "o"), str(out / "c")), odd, sql)


def test_online_regressions_beat_zero(spark, split_tables, tmp_path):
    lin = learners.linear_regression_job(spark, split_tables, str(tmp_path / "t1"), str(tmp_path / "w1"), str(tmp_path / "c1")).toPandas()
    assert ((lin.target - lin.prediction) ** 2).mean() < (lin.target ** 2).mean()
    log = learners.logistic_regression_job(spark, split_tables, str(tmp_path / "t2"), str(tmp_path / "w2"), str(tmp_path / "c2")).toPandas()
    assert set(log.prediction) <= {0.0, 1.0} and len(log) > 0
    versions = sorted(os.listdir(tmp_path / "w1"))
    assert len([v for v in versions if v.startswith("batch_id=")]) == 3


class Landing:
    """A table whose files arrive one after the other; the last one repeats rows of the first."""

    def __init__(self, sf, folder, table, order, repeated):
        self.whole = pq.read_table(f"{sf}/{table}.parquet").sort_by(order)
        self.folder = folder / f"{table}.parquet"
        self.folder.mkdir(parents=True)
        third = len(self.whole) // 3
        self.files = [self.whole.slice(0, third), self.whole.slice(third, third), self.whole.slice(2 * third)]
        if repeated:
            self.files.append(self.files[0].slice(0, third // 2))

    def arrive(self, n):
        for file in self.files[:n]:
            pq.write_table(file, self.folder / f"part-{len(list(self.folder.iterdir()))}.parquet")
        self.files = self.files[n:]


def test_batch_log_after_a_stop(spark, sf, tmp_path):
    landing = Landing(sf, tmp_path / "tables", "page_visits", "ingest_time", repeated=False)
    out, ck = run_paths(tmp_path)
    landing.arrive(2)
    visits.batch_log_job(spark, str(tmp_path / "tables"), out, ck)
    landing.arrive(1)
    log = visits.batch_log_job(spark, str(tmp_path / "tables"), out, ck).toPandas().sort_values("batch")
    assert len(log) == 3 and log.events.sum() == len(landing.whole)
    arrived = landing.whole["ingest_time"].to_pandas().dt.tz_localize(None)
    assert (log.first_ingest.min(), log.last_ingest.max()) == (arrived.min(), arrived.max())


def test_small_files_share_a_batch_when_their_number_is_open(spark, tmp_path):
    spark.range(30).repartition(3).write.parquet(f"{tmp_path}/t.parquet")
    for files, batches in ((None, 1), (1, 3)):
        out = f"{tmp_path}/out-{files}"
        runner.run(runner.table_stream(spark, str(tmp_path), "t", files).writeStream.foreachBatch(runner.batch_writer(out)), f"{out}-checkpoint")
        assert len(runner.batch_ids(spark, out)) == batches
        assert runner.all_batches(spark, out).count() == 30
