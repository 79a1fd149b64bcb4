import numpy as np
import pandas as pd
import pytest

from kestrel.plans import scoring
from tests.oracle import assert_same

CASES = [
    (scoring.binary_classification_curves, scoring.BINARY_CLASSIFICATION_CURVES_SQL),
    (scoring.binary_auc, scoring.BINARY_AUC_SQL),
    (scoring.best_f1_threshold, scoring.BEST_F1_THRESHOLD_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_multiclass_against_numpy(spark, sf):
    s = scoring.scored_events(spark, sf).toPandas()
    y, p = s.label.values, (s.score.values >= 0.5).astype(int)
    got = {(r.metric, r["class"]): r.value for r in scoring.multiclass_metrics(spark, sf).collect()}
    assert got[("accuracy", "all")] == pytest.approx((y == p).mean())
    for c in (0, 1):
        tp = ((y == c) & (p == c)).sum()
        assert got[("precision", str(c))] == pytest.approx(tp / max((p == c).sum(), 1))
        assert got[("recall", str(c))] == pytest.approx(tp / max((y == c).sum(), 1))
    assert got[("count", "1/0")] == ((y == 1) & (p == 0)).sum()
    assert len(got) == 4 + 8 + 4
