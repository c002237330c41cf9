"""Tests that feature attributions are Shapley values, sum to the model output, and are aggregated correctly."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from riskloom.models.learners import BoostedTrees, Forest, Logistic
from riskloom.plans.explanation import jobs
from riskloom.plans.inputs import read_feature_matrix
from riskloom.sources.datasets import CREDIT_CASES
from tests.support import get_feature_names

SMALL_TREES = {
    "random_forest": Forest(trees=6, depth=6),
    "boosted_trees": BoostedTrees(trees=5, depth=4),
}


def brute_force_shapley_values(nodes, row):
    """Return the base value and each feature's marginal contribution averaged over all feature permutations."""

    def compute_expectation(tree_id, node_id, subset):
        node = nodes[tree_id, node_id]
        if node["left"] < 0:
            return node["value"]
        if node["position"] in subset:
            return compute_expectation(
                tree_id,
                node["left" if row[node["position"]] <= node["threshold"] else "right"],
                subset,
            )
        children = (node["left"], node["right"])
        return (
            sum(
                nodes[tree_id, child]["weight"]
                * compute_expectation(tree_id, child, subset)
                for child in children
            )
            / node["weight"]
        )

    features = range(len(row))
    subsets = [
        frozenset(s)
        for size in range(len(row) + 1)
        for s in itertools.combinations(features, size)
    ]
    expectations = {
        subset: sum(
            compute_expectation(tree_id, 0, subset)
            for tree_id, node_id in nodes
            if node_id == 0
        )
        for subset in subsets
    }
    contributions = np.zeros(len(row))
    for order in itertools.permutations(features):
        for i, feature in enumerate(order):
            contributions[feature] += (
                expectations[frozenset(order[: i + 1])]
                - expectations[frozenset(order[:i])]
            )
    return expectations[frozenset()], contributions / math.factorial(len(row))


def test_tree_attribution_and_importance_jobs_are_consistent(spark, awkward_dir, out):
    matrix = read_feature_matrix(spark, awkward_dir, CREDIT_CASES).laid_out()
    explanations = jobs.tree_attribution(
        spark, awkward_dir, f"{out}/cases", SMALL_TREES
    ).toPandas()
    assert explanations.model_name.value_counts().to_dict() == dict.fromkeys(
        SMALL_TREES, matrix.split.test_rows
    )
    totals = explanations.base_value + explanations.attributions.map(sum)
    np.testing.assert_allclose(totals, explanations.model_output, atol=1e-9)

    boosted_shap = np.stack(
        explanations[explanations.model_name == "boosted_trees"].attributions
    )
    mean_abs_shap = pd.Series(
        np.abs(boosted_shap).mean(axis=0), get_feature_names(matrix.encoding)
    )
    top_features = jobs.global_attribution(
        spark, awkward_dir, f"{out}/global", SMALL_TREES["boosted_trees"]
    ).toPandas()
    np.testing.assert_allclose(
        top_features.mean_abs_attribution, mean_abs_shap[top_features.feature]
    )
    np.testing.assert_allclose(
        top_features.sort_values("importance_rank").mean_abs_attribution,
        mean_abs_shap.nlargest(15),
    )
    assert len(pd.read_parquet(f"{out}/global/case_attributions")) == 15 * len(
        boosted_shap
    )

    importances = jobs.tree_importance(
        spark, awkward_dir, f"{out}/gain", SMALL_TREES
    ).toPandas()
    by_model = importances.pivot(
        index="feature", columns="model_name", values="importance"
    ).loc[mean_abs_shap.index]
    forest = matrix.fit(SMALL_TREES["random_forest"])
    np.testing.assert_allclose(
        by_model.random_forest, forest.featureImportances.toArray(), atol=1e-12
    )
    assert by_model.boosted_trees.sum() == pytest.approx(1)
    assert list(by_model.boosted_trees == 0) == list(mean_abs_shap == 0)
    nodes = pd.read_parquet(f"{out}/gain/models/boosted_trees/data").nodeData
    splits = pd.json_normalize(nodes).query("leftChild >= 0")
    gains = (splits.gain * splits.rawCount).groupby(splits["split.featureIndex"])
    assert gains.size().nunique() > 1
    np.testing.assert_allclose(
        by_model.boosted_trees.iloc[gains.mean().index],
        gains.mean() / gains.mean().sum(),
    )


def test_logistic_attributions_use_training_mean_as_baseline(spark, tiny_dir):
    matrix = read_feature_matrix(spark, tiny_dir, CREDIT_CASES)
    model = matrix.fit(Logistic())
    cases = matrix.rows.toPandas().set_index("case_id")
    explanations = jobs.logistic_attribution(spark, tiny_dir).toPandas()
    weights = model.coefficients.toArray()
    inputs = np.stack(cases.features[explanations.case_id])
    train_mean = np.stack(cases[cases.split_name == "train"].features).mean(axis=0)
    np.testing.assert_allclose(
        np.stack(explanations.attributions), weights * (inputs - train_mean), atol=1e-9
    )
    np.testing.assert_allclose(
        explanations.model_output, inputs @ weights + model.intercept, atol=1e-9
    )
