"""The scoring job: classify each incoming message and append it to one CSV log per model."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tonewatch import storage
from tonewatch.models.release import Release
from tonewatch.operators.logs import MODELS, unpivot_predictions, union_models
from tonewatch.operators.messages import once_each
from tonewatch.operators.ordering import rebalance_partitions
from tonewatch.sources import csv_files
from tonewatch.sources.prediction_logs import PredictionLog
from tonewatch.streaming.append_table import AppendTable, FolderStats
from tonewatch.streaming.batch_folders import PENDING_DIR
from tonewatch.streaming.job import (
    TRIGGER_EVERY_TEN_SECONDS,
    StreamJob,
    Trigger,
    cached,
)
from tonewatch.streaming.sources import (
    select_id_and_text,
    with_processing_time,
    with_message_id,
)

logger = logging.getLogger(__name__)


class ScoringJob(StreamJob):
    """Scores messages with all models in a single query. Each message is read, cleaned and embedded
    once, and is written to every log with the same timestamp and ID.

    Each row records the release that scored it. To roll out a new release, stop the job and restart
    it on the same directory; previously logged rows are unchanged.
    """

    def start(
        self,
        messages: DataFrame,
        release: Release,
        trigger: Trigger = TRIGGER_EVERY_TEN_SECONDS,
        *,
        drop_redeliveries: bool = False,
    ) -> StreamingQuery:
        """Score a stream with a ``text`` column and an optional ``message_id`` column.

        ``drop_redeliveries`` deduplicates by ID with no time limit, so the checkpoint retains every
        ID seen. This option cannot be changed when resuming.
        """
        messages = select_id_and_text(messages)
        if drop_redeliveries:
            if "message_id" not in messages.columns:
                raise ValueError(
                    "Redeliveries can only be told by a message_id from the source"
                )
            messages = once_each(messages)
        release = release.for_micro_batches()
        logs = {
            model: self.log(model).table(self.spark).folders
            for model in release.classifiers
        }
        for log in logs.values():
            storage.make_folder(self.spark, log.path)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if any(log.holds(batch_id) for log in logs.values()):
                # A previous attempt staged this batch for all logs, and all must commit that version.
                # Still consume the rows, because upstream stateful operators must reprocess them.
                batch_df.write.format("noop").mode("overwrite").save()
            elif drop_redeliveries:
                with cached(batch_df):
                    self._write_pending(batch_df, release)
            else:
                self._write_pending(with_message_id(batch_df, batch_id), release)
            for model, log in logs.items():
                staging_path = self.path(f"{PENDING_DIR}/model={model}")
                if storage.exists(self.spark, staging_path):
                    log.adopt(staging_path, batch_id)

        return self._start_batches(
            with_processing_time(messages, "logged_at"), process_batch, trigger
        )

    def log(self, model: str) -> PredictionLog:
        return PredictionLog(self.path(model))

    def read(self, models: Sequence[str] = MODELS) -> DataFrame:
        """Return the union of the committed batches in the given models' logs."""
        return union_models(
            {model: self.log(model).read(self.spark) for model in models}
        )

    def maintain(self) -> dict[str, tuple[FolderStats, FolderStats]]:
        """Compact both logs and :meth:`expire` the superseded directories. Logs and returns each
        log's row and file counts before and after, which requires full scans."""
        stats_by_model = {}
        for model, log in zip(MODELS, self._outputs, strict=True):
            stats_before = log.extent()
            log.compact()
            stats_by_model[model] = stats_before, log.extent()
            logger.info(
                "The log of %s held %s and now holds %s", model, *stats_by_model[model]
            )
        self.expire()
        return stats_by_model

    @property
    def _outputs(self) -> list[AppendTable]:
        return [self.log(model).table(self.spark) for model in MODELS]

    def _write_pending(self, batch_df: DataFrame, release: Release) -> None:
        scored_df = release.score(rebalance_partitions(batch_df))
        predictions_df = unpivot_predictions(
            scored_df, list(release.classifiers), "logged_at", "message_id", "text"
        )
        (
            predictions_df.withColumn("release", lit(release.number).cast("int"))
            .write.options(**csv_files.WRITE_OPTIONS, partitionOverwriteMode="static")
            .partitionBy("model")
            .mode("overwrite")
            .csv(self.path(PENDING_DIR))
        )
