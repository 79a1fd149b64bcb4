"""Weibull model of durations against a plain maximiser of its likelihood."""

import math
import random

import numpy as np
import pytest

from kestrel.plans import durations
from tests.oracle import duck


def plain_fit(age, hours, failed):
    """Newton steps on (a, b, ln s), halved where they would lower the likelihood."""
    x, y, d = (np.asarray(v, float) for v in (age, np.log(hours), failed))

    def value(p):
        z = (y - p[0] - p[1] * x) / math.exp(p[2])
        return (d * (z - p[2]) - np.exp(z)).sum()

    def slope(p):
        s = math.exp(p[2])
        z = (y - p[0] - p[1] * x) / s
        e = np.exp(z) - d
        return np.array([e.sum() / s, (e * x).sum() / s, (e * z - d).sum()])

    p = np.array([y.mean(), 0.0, math.log(y.std())])
    for _ in range(200):
        h = 1e-5 * np.maximum(1e-2, abs(p))
        curve = np.column_stack([(slope(p + h * e) - slope(p - h * e)) / (2 * h[i]) for i, e in enumerate(np.eye(3))])
        step = np.linalg.solve(curve, slope(p))
        if step @ slope(p) > 0:
            step = -slope(p) / np.abs(np.diag(curve))
        while value(p - step) < value(p) - 1e-12 and abs(step).max() > 1e-12:
            step = step / 2
        p = p - step
    return p[0], p[1], math.exp(p[2])


def test_model_equals_a_plain_maximiser(spark):
    pick = random.Random(4)  # made-up durations with a known model
    rows = []
    for i in range(3_000):
        age = pick.randrange(18, 80)
        hours = math.exp(3 - 0.02 * age + 0.7 * math.log(-math.log(1 - pick.random())))
        seen = pick.uniform(0, 20)
        rows.append((i, age, min(hours, seen), hours <= seen))
    out, model = durations.weibull_by_age(spark.createDataFrame(rows, "account_id long, age int, hours double, failed boolean"))
    a, b, s = plain_fit(*zip(*[r[1:] for r in rows]))
    assert (model["a"], model["b"], model["s"]) == pytest.approx((a, b, s), rel=1e-4)
    assert (a, b, s) == pytest.approx((3, -0.02, 0.7), rel=0.2)
    first = out.first()
    assert first.reached == pytest.approx([math.exp(a + b * first.age) * (-math.log(1 - p)) ** s for p in (0.3, 0.6)], rel=1e-3)


def test_time_to_first_failure(report_of, sf):
    out, report = report_of(durations.time_to_first_failure, "time_to_first_failure")
    expected = duck(sf, """
        WITH v AS (SELECT visit_id, arg_min(struct_pack(user_id, event_time, status), ingest_time) AS v FROM page_visits GROUP BY visit_id),
        t AS (SELECT v.user_id AS account_id, min(v.event_time) AS first, max(v.event_time) AS last, min(v.event_time) FILTER (v.status = 500) AS error FROM v GROUP BY 1)
        SELECT account_id, age, (epoch_us(coalesce(error, last)) - epoch_us(first)) / 3.6e9 AS hours, error IS NOT NULL AS failed
        FROM t JOIN accounts USING (account_id) WHERE age IS NOT NULL AND coalesce(error, last) > first""")
    both = out.merge(expected, on="account_id", suffixes=("", "_plain"))
    assert len(both) == len(out) == len(expected)
    assert np.allclose(both.hours, both.hours_plain) and (both.failed == both.failed_plain).all()
    a, b, s = plain_fit(both.age, both.hours, both.failed)
    assert (report["a"], report["b"], report["s"]) == pytest.approx((a, b, s), rel=1e-3, abs=1e-5)
    assert np.allclose(both.q60, np.exp(a + b * both.age) * (-np.log(0.4)) ** s, rtol=1e-3)


def test_nothing_failed(spark):
    out, model = durations.weibull_by_age(spark.createDataFrame([(1, 30, 2.0, False)], "account_id long, age int, hours double, failed boolean"))
    assert model is None and out.first().reached is None
