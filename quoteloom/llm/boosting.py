"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one expression.

Splits are chosen from histograms of the gradient and Hessian (``curvature``) of the logistic loss, as in
Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016). Each tree level takes one
aggregation, and only its histogram is collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_distinct, count, count_if, expr, percentile

from quoteloom.llm.corpus import settle
from quoteloom.sources.scratch import scratch_scope

# Examples with identical feature bins are aggregated into one cell. Each tree level scans all cells, this many per task.
CELLS_PER_TASK = 50_000


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``ridge`` is the L2 leaf penalty; ``min_gain`` is the minimum loss reduction to split."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 32
    ridge: float = 1.0
    min_gain: float = 0.5


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node ``n`` routes a row to ``2n`` if feature <= threshold, else ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def score_sql(self) -> str:
        return self._sql({node: f"{value!r}D" for node, value in self.values.items()})

    def leaf_sql(self) -> str:
        return self._sql({})

    def _sql(self, leaves: dict[int, str], node: int = 1) -> str:
        if node not in self.splits:
            return leaves.get(node, str(node))
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold!r}D, {self._sql(leaves, 2 * node)}, {self._sql(leaves, 2 * node + 1)})"


@dataclass
class BoostedTrees:
    """A tree ensemble that predicts log-odds as ``prior`` plus one leaf value from each tree."""

    prior: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive class probability, computed from the feature columns."""
        log_odds = " + ".join(
            [f"{self.prior!r}D", *[tree.score_sql() for tree in self.trees]]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def fit_trees(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a classifier for the boolean ``label`` on non-null numeric ``features``. With no examples, it predicts 0.5."""
    quantile_levels = [step / params.bins for step in range(1, params.bins + 1)]
    quantiles = [array_distinct(percentile(name, quantile_levels)) for name in features]
    total, positives, *bin_edges = examples.agg(
        count("*"), count_if(label), *quantiles
    ).first()
    model = BoostedTrees(math.log((positives + 1) / (total - positives + 1)))
    if not total:
        return model

    # Represent each bin by its upper bound so that the trees work on both binned and raw values.
    binned = [
        _upper_bound(name, edges).alias(name)
        for name, edges in zip(features, bin_edges, strict=True)
    ]
    with scratch_scope():
        cells = settle(
            examples.groupBy(*binned).agg(
                count("*").alias("_rows"), count_if(label).alias("_true")
            )
        )
        cells = cells.coalesce(math.ceil(cells.count() / CELLS_PER_TASK))
        while (
            len(model.trees) < params.trees
            and (tree := _grow_tree(cells, features, model, params)).splits
        ):
            model.trees.append(tree)
    return model


def _upper_bound(feature: str, bin_edges: list[float]) -> Column:
    cases = " ".join(
        f"WHEN `{feature}` <= {edge!r}D THEN {edge!r}D" for edge in bin_edges
    )
    return expr(f"CASE {cases} ELSE {bin_edges[-1]!r}D END")


def _grow_tree(
    cells: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    params: BoostingParams,
) -> Tree:
    scored = cells.withColumn("_chance", model.probability())
    features_sql = ", ".join(f"`{name}`" for name in features)
    tree = Tree()
    for level in range(params.depth):
        gradient_stats = scored.selectExpr(
            f"{tree.leaf_sql()} AS node",
            "_rows * _chance - _true AS gradient",
            "_rows * _chance * (1 - _chance) AS curvature",
            f"array({features_sql}) AS bounds",
        ).selectExpr(
            "node", "gradient", "curvature", "posexplode(bounds) AS (feature, bound)"
        )
        # Fixed-point sums are independent of row order, which makes training deterministic.
        sums = [
            expr(f"sum(bigint({name} * 1e9)) / 1e9 AS {name}")
            for name in ("gradient", "curvature")
        ]
        histograms = defaultdict(lambda: defaultdict(list))
        for row in sorted(
            gradient_stats.groupBy("node", "feature", "bound").agg(*sums).collect()
        ):
            if row.node >= 2**level:
                histograms[row.node][features[row.feature]].append(row)
        if not [
            node
            for node, histogram in histograms.items()
            if _split_node(tree, node, histogram, params)
        ]:
            break
    return tree


def _split_node(
    tree: Tree, node: int, histogram: dict[str, list[Row]], params: BoostingParams
) -> bool:
    """Apply the best split if its gain exceeds ``min_gain``, and return whether the node was split."""
    best_gain = params.min_gain
    for feature, bins in histogram.items():
        gradient = sum(row.gradient for row in bins)
        hessian = sum(row.curvature for row in bins)
        left_gradient = left_hessian = 0.0
        for row in bins[:-1]:
            left_gradient = left_gradient + row.gradient
            left_hessian = left_hessian + row.curvature
            left_step = left_gradient / (left_hessian + params.ridge)
            right_step = (gradient - left_gradient) / (
                hessian - left_hessian + params.ridge
            )
            parent_step = gradient / (hessian + params.ridge)
            gain = (
                left_step * left_gradient
                + right_step * (gradient - left_gradient)
                - parent_step * gradient
            ) / 2
            if gain > best_gain:
                best_gain = gain
                tree.splits[node] = (feature, row.bound)
                tree.values[2 * node] = -params.learning_rate * left_step
                tree.values[2 * node + 1] = -params.learning_rate * right_step
    return node in tree.splits
