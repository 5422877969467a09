"""Import an embedding and two classifiers saved by Spark ML as a release."""

import json
import logging
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tonewatch import storage
from tonewatch.models.classifiers import (
    MAX_CLASSES,
    MAX_NODES,
    ForestModel,
    LogisticModel,
)
from tonewatch.models.embedding import MAX_BROADCAST_BYTES, Embedding
from tonewatch.models.release import MissingModelError, Release
from tonewatch.operators.cleaning import Cleaner
from tonewatch.sources import tables

logger = logging.getLogger(__name__)

# Embedding join skew: how many of the most frequent words to salt, and the target rows per salt.
MAX_SALTED_WORDS = 100_000
USES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SparkMlModels:
    """The folders of a ``Word2VecModel``, a ``LogisticRegressionModel`` and a
    ``RandomForestClassificationModel``. They are only ever read here.

    Spark ML loads a model whole into one process, so each is measured first. A classifier that is
    too large is refused. An embedding beyond ``max_embedding_bytes`` stays a table and is joined.
    """

    word2vec: str
    logreg: str
    forest: str
    max_embedding_bytes: int = MAX_BROADCAST_BYTES

    @classmethod
    def under(cls, path: str) -> Self:
        """Build the model paths under ``path``, using the folder names existing scorers expect."""
        return cls(
            f"{path}/Word2Vector",
            f"{path}/Logistic_Regression",
            f"{path}/Random_Forest",
        )

    def to_release(self, spark: SparkSession, cleaner: Cleaner) -> Release:
        """Convert the models to an unpublished release without copying the embedding data."""
        embedding = self._embedding(spark)
        forest_metadata = self._check_classifiers(spark)
        logreg = LogisticRegressionModel.load(self.logreg)
        if not embedding.size == logreg.numFeatures == forest_metadata["numFeatures"]:
            raise ValueError(
                f"The embedding gives {embedding.size} features, but the regression takes"
                f" {logreg.numFeatures} and the forest {forest_metadata['numFeatures']}"
            )
        if logreg.numClasses != forest_metadata["numClasses"]:
            raise ValueError(
                f"The regression has {logreg.numClasses} classes,"
                f" but the forest {forest_metadata['numClasses']}"
            )
        classifiers = {
            "logreg": LogisticModel.from_spark_ml(logreg),
            "forest": ForestModel.from_saved_nodes(
                spark.read.parquet(f"{self.forest}/data")
            ),
        }
        return Release(cleaner, embedding, classifiers)

    def class_changes(self, release: Release, df: DataFrame) -> dict[str, int]:
        """Log and return, per classifier, the number of rows where the Spark ML model and the
        release predict different classes. Each distinct text is scored once."""
        spark = df.sparkSession
        self._check_classifiers(spark)
        spark_ml_models = {
            "logreg": LogisticRegressionModel.load(self.logreg),
            "forest": RandomForestClassificationModel.load(self.forest),
        }
        text_counts_df = df.groupBy("text").agg(F.count("*").alias("copies"))
        scored_df = (
            release.score(text_counts_df)
            .withColumn("terms", release.cleaner.terms())
            .drop("text")
        )
        with storage.Scratch(spark, "class-changes") as scratch:
            comparison_df = self._with_features(scratch.store(scored_df, "scored"))
            for name, model in spark_ml_models.items():
                model.setFeaturesCol("features").setPredictionCol(name)
                comparison_df = (
                    model.setProbabilityCol("")
                    .setRawPredictionCol("")
                    .transform(comparison_df)
                )
            mismatch_aggs = (
                F.sum(when(col(name) != col(f"{name}_class"), col("copies"))).alias(
                    name
                )
                for name in spark_ml_models
            )
            mismatch_counts = (
                comparison_df.agg(*mismatch_aggs).fillna(0).first().asDict()
            )
        for name, count in mismatch_counts.items():
            level = logging.WARNING if count else logging.INFO
            logger.log(
                level, "The release and the saved %s differ on %d texts", name, count
            )
        return mismatch_counts

    def _with_features(self, df: DataFrame) -> DataFrame:
        """Add the mean vector of ``terms`` as ``features``, bypassing the release's own lookup."""
        embedding = self._embedding(df.sparkSession)
        if embedding.is_broadcast:
            model = Word2VecModel.load(self.word2vec)
            return model.setInputCol("terms").setOutputCol("features").transform(df)
        # Salt frequent words to avoid join skew, replicating each word's vector once per salt.
        text_hash = xxhash64("terms").alias("text")
        tokens_df = df.select(text_hash, explode("terms").alias("word"))
        salts_df = tokens_df.groupBy("word").agg(
            ceil(F.count("*") / USES_PER_TASK).alias("salts")
        )
        salts_df = salts_df.orderBy(desc("salts"), "word").limit(MAX_SALTED_WORDS)
        tokens_df, vectors_df = (
            side_df.join(broadcast(salts_df), "word", "left").fillna(1, "salts")
            for side_df in (tokens_df, embedding.vectors)
        )
        salted_vectors_df = vectors_df.withColumn(
            "salt", explode(sequence(lit(0), col("salts") - 1))
        )
        dimensions = range(embedding.size)
        sums_df = (
            tokens_df.withColumn("salt", pmod("text", "salts"))
            .join(salted_vectors_df, ["word", "salt"])
            .groupBy("text")
            .agg(array(*(F.sum(col("vector")[i]) for i in dimensions)).alias("sum"))
        )
        mean = transform("sum", lambda total: total / size("terms"))
        features = array_to_vector(
            coalesce(mean, array_repeat(lit(0.0), embedding.size))
        )
        return (
            df.select("*", text_hash)
            .join(sums_df, "text", "left")
            .withColumn("features", features)
        )

    def _embedding(self, spark: SparkSession) -> Embedding:
        _metadata(spark, self.word2vec, Word2VecModel)
        reader = spark.read.schema(tables.SCHEMAS[Embedding.TABLE])
        return Embedding(
            reader.parquet(f"{self.word2vec}/data"), self.max_embedding_bytes
        )

    def _check_classifiers(self, spark: SparkSession) -> dict:
        """Validate that both classifiers exist and fit the size limits; return forest metadata."""
        _metadata(spark, self.logreg, LogisticRegressionModel)
        forest_metadata = _metadata(spark, self.forest, RandomForestClassificationModel)
        (num_classes,) = (
            spark.read.schema("numClasses int").parquet(f"{self.logreg}/data").first()
        )
        num_nodes = (
            spark.read.schema("treeID int").parquet(f"{self.forest}/data").count()
        )
        if (
            max(num_classes, forest_metadata["numClasses"]) > MAX_CLASSES
            or num_nodes > MAX_NODES
        ):
            raise ValueError(
                f"Classifiers may have {MAX_CLASSES:,} classes and {MAX_NODES:,} nodes at most,"
                f" but these have {max(num_classes, forest_metadata['numClasses']):,} and {num_nodes:,}"
            )
        return forest_metadata


def import_release(
    spark: SparkSession,
    models: SparkMlModels,
    cleaner: Cleaner,
    models_path: str,
    texts: DataFrame | None = None,
) -> Release:
    """Publish the models as the latest release under ``models_path`` and return it reloaded.

    If ``texts`` is given, log how many predictions differ between the source models and the release.
    """
    release_number = models.to_release(spark, cleaner).publish(models_path).number
    logger.info("Published release %d in %s", release_number, models_path)
    release = Release.load(spark, f"{models_path}/release={release_number}")
    if texts is not None:
        models.class_changes(release, texts)
    return release


def _metadata(spark: SparkSession, folder: str, kind: type) -> dict:
    if not all(
        storage.exists(spark, f"{folder}/{subdir}") for subdir in ("metadata", "data")
    ):
        raise MissingModelError(f"No saved {kind.__name__} in {folder}")
    metadata = json.loads(spark.read.text(f"{folder}/metadata").first().value)
    if metadata["class"].rpartition(".")[2] != kind.__name__:
        raise ValueError(f"{folder} holds a {metadata['class']}, not a {kind.__name__}")
    return metadata
