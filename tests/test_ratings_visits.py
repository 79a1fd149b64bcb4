import math

import pandas as pd
import pytest

from kestrel.plans import visits


def test_chi_square_status_by_url(spark, sf):
    got = visits.chi_square_status_by_url(spark, sf).collect()[0]
    from tests.oracle import duck

    want = duck(sf, visits.CHI_SQUARE_STATUS_BY_URL_SQL).iloc[0]
    assert got.statistic == pytest.approx(want.statistic, rel=1e-9)
    assert got.dof == want.dof and 0 <= got.pvalue <= 1


def test_uniform_fit_and_ks(spark, sf):
    import numpy as np

    pv = pd.read_parquet(f"{sf}/page_visits.parquet").sort_values("ingest_time").drop_duplicates("visit_id")
    counts = pv.url.value_counts().values.astype(float)
    e = counts.sum() / len(counts)
    got = visits.chi_square_uniform_fit(spark, sf).collect()[0]
    assert got.statistic == pytest.approx(((counts - e) ** 2 / e).sum(), rel=1e-9)
    assert got.dof == len(counts) - 1
    t = pv.event_time.dt.tz_convert("UTC")
    x = np.sort(((t - t.dt.normalize()).dt.total_seconds() / 86400.0).values)
    n = len(x)
    d = max(((np.arange(1, n + 1) / n) - x).max(), (x - np.arange(n) / n).max())
    ks = visits.ks_test_time_of_day(spark, sf).collect()[0]
    assert ks.statistic == pytest.approx(d, abs=1e-9)
    assert 0 <= ks.pvalue <= 1


def test_visitor_panel(spark, sf, tmp_path):
    views = pd.read_parquet(f"{sf}/page_visits.parquet")
    panel = visits.visitor_panel(spark, sf).toPandas()
    users = set(panel.user_id)
    assert len(users) == views.user_id.nunique() // 10
    assert sorted(panel.visit_id) == sorted(views.visit_id[views.user_id.isin(users)])
    spark.read.parquet(f"{sf}/page_visits.parquet").repartition(5, "url").write.parquet(str(tmp_path / "page_visits.parquet"))
    assert set(visits.visitor_panel(spark, str(tmp_path)).toPandas().user_id) == users
