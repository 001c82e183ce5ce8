import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from dwellmark.llm.lasso import fit_lasso_logistic
from tests.support import table


def test_weights_are_sparse_and_match_spark_ml(spark):
    rng = np.random.default_rng(5)
    features = np.column_stack(
        [rng.random((600, 5)) < [0.5, 0.2, 0.5, 0.7, 0.1], np.ones(600)]
    )
    labels = (features @ [3, -2, 0, 0, 0, -1] > rng.logistic(size=600)).astype(float)
    counts = rng.integers(1, 9, 600)
    rows = zip(features.tolist(), labels.tolist(), counts.tolist(), strict=True)
    examples_df = table(
        spark, "values array<double>, label double, count bigint", rows
    ).coalesce(1)
    training_df = examples_df.withColumn("features", array_to_vector("values"))
    expected = LogisticRegression(
        regParam=0.04, elasticNetParam=1.0, weightCol="count"
    ).fit(training_df)

    intercept, weights = fit_lasso_logistic(features, labels, counts, 0.04)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [intercept, *weights] == pytest.approx(
        [expected.intercept, *expected.coefficients.toArray()], abs=0.005
    )


def test_separable_classes_get_finite_weights():
    intercept, weights = fit_lasso_logistic(
        np.array([[False], [True]]), np.array([0.0, 1.0]), np.array([5, 5]), 0.01
    )
    # At the optimum, each predicted probability differs from its label by exactly the L1 penalty.
    assert 1 / (1 + np.exp(-intercept - np.array([0, weights[0]]))) == pytest.approx(
        [0.01, 0.99], abs=1e-4
    )
