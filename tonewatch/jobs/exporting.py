"""Export a release in Spark ML's persistence format for downstream scorers."""

import json
import logging
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewatch import storage
from tonewatch.jobs.importing import SparkMlModels
from tonewatch.models.classifiers import ForestModel, LogisticModel
from tonewatch.models.embedding import Embedding
from tonewatch.models.release import Release
from tonewatch.session import create_literal_df, run_concurrently

logger = logging.getLogger(__name__)

# The Spark version whose persistence format is written. Later versions can also read it.
LAYOUT_VERSION = "2.4.4"
# The embedding's input and output column names, as expected by existing scorers.
TERMS_COL = "FilteredSentimentText"
FEATURES_COL = "features"
CLASSIFIER_COLUMNS = {
    "featuresCol": FEATURES_COL,
    "labelCol": "label",
    "predictionCol": "prediction",
    "probabilityCol": "probability",
    "rawPredictionCol": "rawPrediction",
}
TREE_NODES_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


def export_release(
    release: Release, models: SparkMlModels, texts_df: DataFrame | None = None
) -> dict[str, int]:
    """Write the embedding and both classifiers in Spark ML format, overwriting any earlier export.

    Nothing is refitted or rounded, and the release is not modified. If ``texts_df`` is given, score
    it with the exported models in Spark ML, then log and return the number of predictions per
    classifier that differ from the release's.
    """
    spark = release.embedding.vectors.sparkSession
    vector_size = release.embedding.size
    logreg = release.classifiers["logreg"]
    forest = release.classifiers["forest"]
    run_concurrently(
        spark,
        lambda: _write_embedding(spark, release.embedding, models.word2vec),
        lambda: _write_regression(spark, logreg, models.logreg),
        lambda: _write_forest(spark, forest, vector_size, models.forest),
    )
    return {} if texts_df is None else models.class_changes(release, texts_df)


def _write_embedding(spark: SparkSession, embedding: Embedding, folder: str) -> None:
    embedding.vectors.write.mode("overwrite").parquet(f"{folder}/data")
    params = {
        "inputCol": TERMS_COL,
        "outputCol": FEATURES_COL,
        "vectorSize": embedding.size,
    }
    _write_metadata(
        spark, folder, _build_metadata("feature.Word2VecModel", "w2v", params)
    )


def _write_regression(spark: SparkSession, model: LogisticModel, folder: str) -> None:
    weights = model.weights
    intercepts = DenseVector(model.table["intercept"].to_numpy())
    row = (
        *weights.shape,
        intercepts,
        DenseMatrix(*weights.shape, weights.ravel(), True),
        True,
    )
    schema = (
        StructType.fromDDL("numClasses int, numFeatures int")
        .add("interceptVector", VectorUDT())
        .add("coefficientMatrix", MatrixUDT())
        .add("isMultinomial", "boolean")
    )
    _write_single_file(spark.createDataFrame([row], schema), f"{folder}/data")
    params = {**CLASSIFIER_COLUMNS, "family": "multinomial"}
    model_class = "classification.LogisticRegressionModel"
    _write_metadata(spark, folder, _build_metadata(model_class, "logreg", params))


def _write_forest(
    spark: SparkSession, model: ForestModel, num_features: int, folder: str
) -> None:
    trees = model.table["nodes"]
    params = {**CLASSIFIER_COLUMNS, "impurity": "gini"}
    nodes = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, tree in enumerate(trees)
        for node in _serialize_subtree(tree.as_py())
    ]
    arrow_schema = to_arrow_schema(StructType.fromDDL(TREE_NODES_SCHEMA))
    _write_single_file(
        spark.createDataFrame(pa.Table.from_pylist(nodes, arrow_schema)),
        f"{folder}/data",
    )

    model_class = "classification.DecisionTreeClassificationModel"
    trees_metadata = [
        (n, _build_metadata(model_class, f"dtc_{n}", params), 1.0)
        for n in range(len(trees))
    ]
    trees_metadata = create_literal_df(
        spark, trees_metadata, "treeID int, metadata string, weights double"
    )
    _write_single_file(trees_metadata, f"{folder}/treesMetadata")
    extra_metadata = {
        "numFeatures": num_features,
        "numClasses": model.classes,
        "numTrees": len(trees),
    }
    model_class = "classification.RandomForestClassificationModel"
    metadata = _build_metadata(
        model_class, "rfc", {**params, "numTrees": len(trees)}, **extra_metadata
    )
    _write_metadata(spark, folder, metadata)


def _serialize_subtree(
    nodes: list[dict], index: int = 0, node_id: int = 0
) -> list[dict]:
    """Serialize the subtree rooted at ``nodes[index]``, assigning pre-order ids from ``node_id``.

    The class counts, impurity and gain of each internal node are derived from its leaves.
    """
    node, left, right = nodes[index], [], []
    counts = np.array(node["counts"], float)
    gain = -1.0
    child_ids = (-1, -1)
    thresholds = []
    if node["feature"] >= 0:
        left = _serialize_subtree(nodes, node["left_node"], node_id + 1)
        right = _serialize_subtree(nodes, node["right_node"], node_id + 1 + len(left))
        child_counts = np.array([left[0]["impurityStats"], right[0]["impurityStats"]])
        counts = child_counts.sum(axis=0)
        child_ids = (left[0]["id"], right[0]["id"])
        weighted_impurity = sum(
            child.sum() * _gini_impurity(child) for child in child_counts
        ) / (counts.sum() or 1)
        gain = float(_gini_impurity(counts) - weighted_impurity)
        thresholds = [node["threshold"]]
    node_data = {
        "id": node_id,
        "prediction": float(counts.argmax()),
        "impurity": _gini_impurity(counts),
        "impurityStats": counts.tolist(),
        "gain": gain,
        "leftChild": child_ids[0],
        "rightChild": child_ids[1],
        "split": {
            "featureIndex": node["feature"],
            "leftCategoriesOrThreshold": thresholds,
            "numCategories": -1,
        },
    }
    return [node_data, *left, *right]


def _gini_impurity(counts: np.ndarray) -> float:
    return float(1 - np.square(counts / counts.sum()).sum()) if counts.any() else 0.0


def _build_metadata(
    kind: str, name: str, settings: Mapping[str, object], **extra_metadata: int
) -> str:
    """Build Spark ML metadata JSON with a fixed timestamp and UID so exports are deterministic."""
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.{kind}",
            "timestamp": 0,
            "sparkVersion": LAYOUT_VERSION,
            "uid": f"{name}_exported",
            "paramMap": settings,
            "defaultParamMap": {},
            **extra_metadata,
        }
    )


def _write_metadata(spark: SparkSession, folder: str, metadata: str) -> None:
    path = f"{folder}/metadata"
    create_literal_df(spark, [(metadata,)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)
    (part_file,) = spark.read.text(path).inputFiles()
    storage.move_into_place(
        spark, f"{path}/{part_file.rpartition('/')[2]}", f"{path}/part-00000"
    )


def _write_single_file(df: DataFrame, path: str) -> None:
    df.repartition(1).write.mode("overwrite").parquet(path)
