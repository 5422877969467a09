"""Trained classifiers stored as plain tables, and inference on text vectors.

Spark ML trains the models (see :mod:`tonewatch.models.tuning`) but cannot rebuild one from a table,
so predictions are computed on Arrow batches. The prediction functions are nested so that they are
pickled by value and workers do not need to import this package.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
)

from tonewatch.sources import tables
from tonewatch.storage import Scratch

# A classifier is serialized with every task. Its size depends on hyperparameters, not data volume.
MAX_CLASSES = 10_000
MAX_TREES = 10_000
MAX_NODES = 2_000_000
# Replaces the infinite intercept of a single-class fit; the softmax still returns exactly 1.
CERTAIN_SCORE = 1_000.0

# Maps a matrix of text vectors to a matrix of class probabilities, both with one row per text.
Predictor = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LogisticModel:
    """Multinomial logistic regression: ``label``, ``intercept`` and ``weights`` of each class."""

    TABLE = "logreg_weights"
    table: pa.Table

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            tables.read_small_table(spark, folder, cls.TABLE, MAX_CLASSES).sort_by(
                "label"
            )
        )

    @classmethod
    def from_spark_ml(cls, model: LogisticRegressionModel) -> Self:
        weights = model.coefficientMatrix.toArray().tolist()
        intercepts = np.nan_to_num(
            model.interceptVector.toArray(), posinf=CERTAIN_SCORE, neginf=-CERTAIN_SCORE
        ).tolist()
        if len(weights) < model.numClasses:
            # A binomial model stores only the coefficients of class 1 relative to class 0.
            weights = [[0.0] * model.numFeatures, *weights]
            intercepts = [0.0, *intercepts]
        labels = range(len(weights))
        return cls(
            pa.table({"label": labels, "intercept": intercepts, "weights": weights})
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        tables.replace_small(spark, self.table, folder, self.TABLE)

    @property
    def weights(self) -> np.ndarray:
        return np.array(self.table["weights"].to_pylist())

    @property
    def classes(self) -> int:
        return self.table.num_rows

    def predictor(self) -> Predictor:
        weights = self.weights
        intercepts = self.table["intercept"].to_numpy()

        def predict_proba(vectors):
            # Avoid matmul: its rounding can vary by row position, so equal texts could score unequally.
            logits = (
                np.column_stack([(vectors * row).sum(axis=1) for row in weights])
                + intercepts
            )
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            return exp_logits / exp_logits.sum(axis=1, keepdims=True)

        return predict_proba


@dataclass(frozen=True)
class ForestModel:
    """A random forest stored as one row of ``tree_id`` and ``nodes`` per tree.

    Traversal starts at node 0 and follows ``left_node`` if the ``feature`` value is at most
    ``threshold``, otherwise ``right_node``, until it reaches a leaf (feature -1). The forest's
    probabilities are the mean of the leaf class distributions, not a majority vote.
    """

    TABLE = "forest_trees"
    table: pa.Table

    def __post_init__(self):
        if len(pc.list_flatten(self.table["nodes"])) > MAX_NODES:
            raise ValueError(f"A forest may have at most {MAX_NODES:,} nodes")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            tables.read_small_table(spark, folder, cls.TABLE, MAX_TREES).sort_by(
                "tree_id"
            )
        )

    @classmethod
    def from_spark_ml(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> Self:
        """Convert a Spark ML forest via its saved files, the only way to read its nodes in Python."""
        with Scratch(spark, "forest") as scratch:
            path = scratch.path("model")
            model.write().session(spark).save(path)
            return cls.from_saved_nodes(spark.read.parquet(f"{path}/data"))

    @classmethod
    def from_saved_nodes(cls, nodes: DataFrame) -> Self:
        """Convert the ``data`` table of a forest saved by Spark ML."""
        node = struct(
            col("split.featureIndex").alias("feature"),
            coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)).alias(
                "threshold"
            ),
            col("leftChild").alias("left_node"),
            col("rightChild").alias("right_node"),
            col("impurityStats").alias("counts"),
        )
        trees = (
            nodes.select(col("treeID").cast("bigint").alias("tree_id"), "nodeData.*")
            .groupBy("tree_id")
            .agg(
                sort_array(collect_list(struct("id", node.alias("node")))).alias(
                    "nodes"
                )
            )
        )
        return cls(
            trees.withColumn("nodes", col("nodes.node")).toArrow().sort_by("tree_id")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        tables.replace_small(spark, self.table, folder, self.TABLE)

    def cut_to(self, max_depth: int) -> Self:
        """Return a copy of the forest with every tree pruned to ``max_depth``."""
        trees = [
            _prune_tree(nodes, max_depth) for nodes in self.table["nodes"].to_pylist()
        ]
        columns = {"tree_id": self.table["tree_id"], "nodes": trees}
        return type(self)(pa.table(columns, schema=self.table.schema))

    @property
    def classes(self) -> int:
        return max(len(node["counts"]) for node in self.table["nodes"][0])

    def predictor(self) -> Predictor:
        trees = [_tree_to_arrays(nodes.values) for nodes in self.table["nodes"]]

        def predict_proba(vectors):
            values = vectors.ravel()
            row_offsets = np.arange(len(vectors)) * vectors.shape[1]
            total = 0.0
            for feature, threshold, children, leaf_probs in trees:
                node = np.zeros(len(vectors), np.intp)
                while (split_feature := feature.take(node)).max(initial=-1) >= 0:
                    goes_left = values.take(
                        row_offsets + split_feature
                    ) <= threshold.take(node)
                    node = children.take(2 * node + goes_left)
                total = total + leaf_probs.take(node, axis=0)
            return total / len(trees)

        return predict_proba


Classifier = LogisticModel | ForestModel
CLASSIFIERS: Mapping[str, type[Classifier]] = {
    "logreg": LogisticModel,
    "forest": ForestModel,
}


def classify(
    df: DataFrame, classifiers: Mapping[str, Classifier], *, probabilities: bool = False
) -> DataFrame:
    """Replace ``vector`` with a ``<name>_class`` column per classifier; ties go to the lowest class.

    If ``probabilities`` is set, also add ``<name>_probabilities`` arrays. All classifiers share one
    UDF, which Spark chains to the embedding UDF in the same Python worker, so the vectors are never
    serialized to the JVM.
    """
    predictors = [classifier.predictor() for classifier in classifiers.values()]
    outputs = {"class": "double"} | (
        {"probabilities": "array<double>"} if probabilities else {}
    )
    fields = {
        f"{name}_{suffix}": dtype
        for name in classifiers
        for suffix, dtype in outputs.items()
    }

    @arrow_udf(
        f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in fields.items())}>"
    )
    def predict(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        columns = []
        for predictor in predictors:
            probs = predictor(matrix)
            columns.append(pa.array(probs.argmax(axis=1), pa.float64()))
            if probabilities:
                offsets = np.arange(len(probs) + 1, dtype=np.int32) * probs.shape[1]
                columns.append(pa.ListArray.from_arrays(offsets, probs.ravel()))
        return pa.StructArray.from_arrays(columns, names=list(fields))

    other_cols = [name for name in df.columns if name != "vector"]
    return df.select(*other_cols, predict("vector").alias("_outputs")).select(
        *other_cols, "_outputs.*"
    )


def _prune_tree(nodes: list[dict], max_depth: int) -> list[dict]:
    """Return a tree's nodes pruned to ``max_depth``. As in training, sibling leaves that predict the
    same class are collapsed into their parent."""
    pruned = []

    def visit(node: dict, depth_left: int) -> int:
        index = len(pruned)
        pruned.append(
            {**node, "feature": -1, "threshold": 0.0, "left_node": -1, "right_node": -1}
        )
        if node["feature"] >= 0 and depth_left:
            left, right = (
                visit(nodes[node[key]], depth_left - 1)
                for key in ("left_node", "right_node")
            )
            predicted_classes = {
                np.argmax(pruned[child]["counts"]) for child in (left, right)
            }
            if len(pruned) == left + 2 and len(predicted_classes) == 1:
                del pruned[left:]
            else:
                pruned[index] = {**node, "left_node": left, "right_node": right}
        return index

    visit(nodes[0], max_depth)
    return pruned


def _tree_to_arrays(nodes: pa.StructArray) -> tuple[np.ndarray, ...]:
    """Return a tree's features, thresholds, (right, left) child pairs and leaf probabilities.

    Each leaf points to itself so that traversal can be vectorized across all texts.
    """
    feature, threshold, left, right = (
        nodes.field(name).to_numpy()
        for name in ("feature", "threshold", "left_node", "right_node")
    )
    is_leaf = feature < 0
    node_ids = np.arange(len(nodes))
    counts = (
        nodes.field("counts")
        .filter(is_leaf)
        .flatten()
        .to_numpy()
        .reshape(is_leaf.sum(), -1)
    )
    totals = counts.sum(axis=1, keepdims=True)
    leaf_probs = np.zeros((len(nodes), counts.shape[1]))
    leaf_probs[is_leaf] = counts / np.where(totals > 0, totals, 1)
    children = np.where(is_leaf, node_ids, [right, left]).T.ravel()
    return feature.astype(np.intp), threshold, children, leaf_probs
