"""Model releases: a text cleaner, an embedding and classifiers that must be versioned together."""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tonewatch import storage
from tonewatch.functions.labels import SENTIMENTS
from tonewatch.models.classifiers import CLASSIFIERS, Classifier, classify
from tonewatch.models.embedding import Embedding
from tonewatch.operators.cleaning import Cleaner
from tonewatch.operators.logs import MODELS
from tonewatch.session import run_concurrently
from tonewatch.sources import tables


class MissingModelError(FileNotFoundError):
    """Raised when a requested model has not been saved."""


@dataclass(frozen=True)
class Release:
    """All artifacts needed to classify text, saved as Parquet tables in one folder.

    :meth:`publish` writes releases as ``release=1``, ``release=2`` and so on under one path, and
    :meth:`load` reads the latest. Publishing is a single atomic rename, so a scoring job cannot pair
    a new embedding with an old classifier. Earlier releases are retained for rollback.
    ``settings`` holds the row of the settings table, if the release was trained by this package.
    """

    cleaner: Cleaner
    embedding: Embedding
    classifiers: Mapping[str, Classifier]
    number: int | None = None
    settings: Mapping[str, float] = field(default_factory=dict)

    @property
    def classes(self) -> int:
        """The number of classes. This is the source of truth for all downstream steps."""
        counts = (classifier.classes for classifier in self.classifiers.values())
        return next(counts, self.settings.get("classes", len(SENTIMENTS)))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, models: Sequence[str] = MODELS
    ) -> Self:
        """Load the latest release under ``path``, or the release stored directly in ``path``."""
        folder = resolve_release_folder(spark, path)
        release_match = re.search(r"\brelease=(\d+)/?$", folder)
        required = [
            "stop_words",
            Embedding.TABLE,
            *(CLASSIFIERS[name].TABLE for name in models),
        ]
        missing = [
            name
            for name in required
            if not storage.exists(spark, tables.get_table_path(folder, name))
        ]
        if missing:
            raise MissingModelError(
                f"No saved {', '.join(missing)} in {folder}; train first"
            )
        components = (Cleaner, Embedding, *(CLASSIFIERS[name] for name in models))
        settings, cleaner, embedding, *classifiers = run_concurrently(
            spark,
            partial(_load_settings, spark, folder),
            *(partial(component.load, spark, folder) for component in components),
        )
        number = int(release_match[1]) if release_match else None
        return cls(
            cleaner,
            embedding,
            dict(zip(models, classifiers, strict=True)),
            number,
            settings,
        )

    def publish(self, path: str, scores: DataFrame | None = None) -> Self:
        """Save this as the latest release under ``path`` and return a copy with its number set.

        If given, ``scores`` is saved with the release as a record of its evaluation metrics.
        """
        spark = self.embedding.vectors.sparkSession
        staging = f"{path}/_pending-{uuid.uuid4().hex}"
        writes = [
            partial(self.cleaner.save, spark, staging),
            partial(self.embedding.save, staging),
            *(
                partial(classifier.save, spark, staging)
                for classifier in self.classifiers.values()
            ),
        ]
        if self.settings:
            row = pa.Table.from_pylist([dict(self.settings)])
            writes.append(
                partial(tables.replace_small, spark, row, staging, "settings")
            )
        if scores is not None:
            writes.append(partial(tables.replace, scores, staging, "scores"))
        run_concurrently(spark, *writes)
        number = (storage.max_partition_value(spark, path, "release") or 0) + 1
        if not storage.move_into_place(spark, staging, f"{path}/release={number}"):
            raise FileExistsError(
                f"Another job has just published release {number} in {path}"
            )
        return replace(self, number=number)

    def only(self, model: str) -> Self:
        """Return a copy of this release with only the given classifier."""
        return replace(self, classifiers={model: self.classifiers[model]})

    def for_micro_batches(self) -> Self:
        """Return a copy configured for streaming; see :meth:`Embedding.for_micro_batches`."""
        return replace(self, embedding=self.embedding.for_micro_batches())

    def embed(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``terms``, ``known_terms`` and ``vector``."""
        return self.embedding.embed(
            df.withColumn("terms", self.cleaner.terms(text_col))
        )

    def score(
        self, df: DataFrame, text_col: str = "text", *, probabilities: bool = False
    ) -> DataFrame:
        """Add ``<model>_class`` for each classifier, and optionally ``<model>_probabilities``."""
        embedded_df = self.embed(df, text_col).select(*df.columns, "vector")
        return classify(embedded_df, self.classifiers, probabilities=probabilities)


def resolve_release_folder(spark: SparkSession, path: str) -> str:
    """Return the latest release folder under ``path``, or ``path`` itself if there is none."""
    latest = storage.max_partition_value(spark, path, "release")
    return path if latest is None else f"{path}/release={latest}"


def _load_settings(spark: SparkSession, folder: str) -> dict[str, float]:
    if not storage.exists(spark, tables.get_table_path(folder, "settings")):
        return {}
    (row,) = tables.read_small_table(spark, folder, "settings", 1).to_pylist()
    return {name: value for name, value in row.items() if value is not None}
