"""Dependence on labels, categories found in numbers, and regressions on them."""

import itertools

import numpy as np
import pandas as pd
import pytest
from kestrel.plans import pricing
from tests.oracle import rows


def test_component_regression_equals_numpy(spark, sf):
    out = pricing.house_price_component_regression(spark, sf).toPandas().set_index("model")
    from kestrel.operators.sampling import random_split_parts

    split = random_split_parts(spark.read.parquet(f"{sf}/houses.parquet").where("bathrooms IS NOT NULL").selectExpr(*pricing.FEATURES, "price AS label"), 0.4, pricing.SEED).toPandas()
    x = split[pricing.FEATURES].to_numpy(float)
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    main = x @ np.linalg.eigh(np.cov(x.T))[1][:, -1:]
    train, y = (split.part == "train").to_numpy(), split.label.to_numpy()
    assert 0.5 < train.mean() < 0.7
    for model, inputs in (("all", x), ("component", main)):
        design = np.c_[np.ones(len(y)), inputs]
        errors = (y - design @ np.linalg.lstsq(design[train], y[train], rcond=None)[0]) ** 2
        assert out.loc[model, ["train_mse", "test_mse"]].tolist() == pytest.approx([errors[train].mean(), errors[~train].mean()], rel=1e-6)
    assert out.train_mse["all"] <= out.train_mse["component"] <= y[train].var()
