import numpy as np
import pytest

from quarry.models import fit as M
from quarry.operators.search import CANDIDATE_FEATURES

FEATURES = ["a", "b", "c", "d"]


def expected_output(nodes: dict, at: int, x, known: set) -> float:
    """A tree's output when only some predictors are known."""
    node = nodes[at]
    if node["leftChild"] < 0:
        return node["prediction"]
    left, right, split = node["leftChild"], node["rightChild"], node["split"]
    if split["featureIndex"] in known:
        return expected_output(nodes, left if x[split["featureIndex"]] <= split["leftCategoriesOrThreshold"][0] else right, x, known)
    return sum(nodes[child]["rawCount"] / node["rawCount"] * expected_output(nodes, child, x, known) for child in (left, right))


def test_partition_count_is_a_setting(spark):
    spark.conf.set("spark.quarry.fitPartitions", "7")
    try:
        assert M.right_sized(spark.range(100)).rdd.getNumPartitions() == 7
    finally:
        spark.conf.unset("spark.quarry.fitPartitions")
