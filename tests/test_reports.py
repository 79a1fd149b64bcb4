"""Reports that model jobs keep: values follow from the data and the fitted model."""

import numpy as np
import pytest

from kestrel.plans import vectors


def test_mixture_components(report_of, sf):
    out, report = report_of(vectors.gaussian_mixture_embeddings, "gaussian_mixture")
    assert sum(report["weights"]) == pytest.approx(1)
    shares = np.stack(out.probability.values).mean(axis=0)
    assert report["weights"] == pytest.approx(shares.tolist(), abs=0.02)
    assert np.array(report["covariances"]).shape == (2, *2 * np.array(report["means"]).shape[1:])


def test_margin_classifier_area(report_of):
    out, report = report_of(vectors.linear_svm_embeddings, "linear_svm")
    above, below = (out[out.target == t].margin.to_numpy() for t in (1, 0))
    pairs = above[:, None] - below[None]
    assert report["area_under_roc"] == pytest.approx(((pairs > 0) + 0.5 * (pairs == 0)).mean(), abs=1e-6)


def test_tree_text_and_accuracies(report_of):
    out, tree = report_of(vectors.tree_classifier_embeddings, "tree_classifier")
    assert "depth=5" in tree["tree"]
    assert 0 < tree["holdout_accuracy"] <= (out.label == out.prediction).mean() + 0.1
    out, network = report_of(vectors.mlp_classifier_embeddings, "mlp_classifier")
    assert network["training_accuracy"] == pytest.approx((out.label == out.prediction).mean())
