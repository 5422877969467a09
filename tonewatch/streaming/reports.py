"""Incrementally updated reports. The cost of a batch scales with its size, not with the history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.text import null_to_empty, words
from tonewatch.models.release import Release
from tonewatch.operators.ordering import rebalance_partitions
from tonewatch.streaming.append_table import AppendTable
from tonewatch.streaming.job import (
    TRIGGER_EVERY_TEN_SECONDS,
    StreamJob,
    Trigger,
    cached,
)
from tonewatch.streaming.keyed_table import UpsertTable
from tonewatch.streaming.pairing import cached_pairs, news_and_updates, pair_by_id
from tonewatch.streaming.sources import (
    select_id_and_text,
    with_processing_time,
    with_message_id,
)


class LiveReport(StreamJob):
    """Scores live messages with both models, appends the predictions to a CSV comparison table and
    maintains cumulative word counts. Both models run in a single pass, so no log join is needed.
    """

    COMPARISON = (
        "logged_at timestamp, message_id bigint, text string,"
        " logreg_class double, forest_class double"
    )

    def start(
        self,
        messages: DataFrame,
        release: Release,
        trigger: Trigger = TRIGGER_EVERY_TEN_SECONDS,
    ) -> StreamingQuery:
        release, class_cols = release.for_micro_batches(), [
            "logreg_class",
            "forest_class",
        ]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            df = with_message_id(batch_df, batch_id).select(
                "logged_at", "message_id", "text"
            )
            with cached(
                release.score(rebalance_partitions(df)).select(*df.columns, *class_cols)
            ) as scored_df:
                self._comparison.append(scored_df, batch_id)
                words_df = scored_df.select(
                    *class_cols, explode(words("text")).alias("word")
                )
                counts_df = words_df.groupBy("word").agg(
                    count("*").alias("count"),
                    count_if(col(class_cols[0]) != col(class_cols[1])).alias(
                        "disputed"
                    ),
                )
                self._counts.merge(counts_df, batch_id)

        timestamped_df = with_processing_time(select_id_and_text(messages), "logged_at")
        return self._start_batches(timestamped_df, process_batch, trigger)

    def comparison(self) -> DataFrame:
        return self._comparison.read().drop("batch")

    def word_counts(self) -> DataFrame:
        """Return each ``word``, its total ``count``, and its ``disputed`` count: occurrences in
        messages on which the models disagree."""
        return self._counts.read()

    @property
    def _outputs(self) -> tuple[AppendTable, UpsertTable]:
        return self._comparison, self._counts

    @property
    def _comparison(self) -> AppendTable:
        return AppendTable(self.spark, self.path("comparison"), self.COMPARISON, "csv")

    @property
    def _counts(self) -> UpsertTable:
        schema = "word string, count bigint, disputed bigint"
        return UpsertTable(
            self.spark, self.path("word_counts"), schema, ["word"], additive=True
        )


class RunningWordCounts(StreamJob):
    """Maintains each word's cumulative ``count`` and ``last_seen`` timestamp.

    Totals are kept in the state store, and each batch upserts only those that changed.
    """

    def start(
        self, messages: DataFrame, trigger: Trigger = TRIGGER_EVERY_TEN_SECONDS
    ) -> StreamingQuery:
        totals_df = (
            messages.select("received_at", explode(words("text")).alias("word"))
            .groupBy("word")
            .agg(count("*").alias("count"), F.max("received_at").alias("last_seen"))
        )
        return self._start_batches(totals_df, self._table.merge, trigger, "update")

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _outputs(self) -> list[UpsertTable]:
        return [self._table]

    @property
    def _table(self) -> UpsertTable:
        schema = "word string, count bigint, last_seen timestamp"
        return UpsertTable(self.spark, self.path("word_counts"), schema, ["word"])


class ReportRefresh(StreamJob):
    """Streams both models' prediction logs and incrementally updates the comparison and word counts.

    The state store holds each message's latest row from each log, so rows may arrive in any order
    and an unmatched message waits indefinitely for the other log. A batch upserts only the affected
    messages. It reads stored rows only to retract the word counts of a text that has changed.
    """

    def start(
        self,
        logs: Mapping[str, DataFrame],
        trigger: Trigger = TRIGGER_EVERY_TEN_SECONDS,
    ) -> StreamingQuery:
        """Start consuming the ``logs["logreg"]`` and ``logs["forest"]`` streams."""
        text_col = null_to_empty("text").alias("text")
        logreg_df = logs["logreg"].select(
            "message_id", struct("logged_at", "prediction", text_col).alias("logreg")
        )
        forest_df = logs["forest"].select(
            "message_id", struct("logged_at", "prediction").alias("forest")
        )
        text_hash = when(col("logreg").isNotNull(), xxhash64("logreg.text"))
        paired_df = pair_by_id(
            logreg_df,
            forest_df,
            F.max("logreg").alias("logreg"),
            F.max("forest").alias("forest"),
            (F.min(text_hash) != F.max(text_hash)).alias("had_other_text"),
        )
        return self._start_batches(
            news_and_updates(paired_df), self._refresh, trigger, "update"
        )

    def comparison(self) -> DataFrame:
        return self._comparison.read()

    def word_counts(self) -> DataFrame:
        return self._counts.read().filter(col("count") > 0)

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached_pairs(batch_df) as pairs_df:
            changes_df = pairs_df.select(
                "*",
                "logreg.text",
                col("logreg.prediction").alias("logreg_class"),
                col("forest.prediction").alias("forest_class"),
            )
            # Once a text has changed, each update retracts the stored text's counts and adds its own.
            is_revised = col("is_update") & col("had_other_text")
            should_count = is_revised | (col("is_new") & ~col("had_other_text"))
            text_deltas_df = changes_df.filter(should_count).select(
                "text", lit(1).alias("sign")
            )
            revised_ids_df = changes_df.filter(is_revised).select("message_id")
            if not revised_ids_df.isEmpty():
                previous_df = self._comparison.read(
                    batch_id - 1, matching=revised_ids_df
                )
                text_deltas_df = text_deltas_df.union(
                    previous_df.select("text", lit(-1))
                )
            deltas_by_word = text_deltas_df.select(
                "sign", explode(words("text")).alias("word")
            ).groupBy("word")
            self._counts.merge(
                deltas_by_word.agg(F.sum("sign").alias("count")), batch_id
            )
            self._comparison.merge(changes_df.filter("is_update"), batch_id)

    @property
    def _outputs(self) -> list[UpsertTable]:
        return [self._comparison, self._counts]

    @property
    def _comparison(self) -> UpsertTable:
        schema = (
            "message_id bigint, text string, logreg_class double, forest_class double"
        )
        return UpsertTable(self.spark, self.path("comparison"), schema, ["message_id"])

    @property
    def _counts(self) -> UpsertTable:
        schema = "word string, count bigint"
        return UpsertTable(
            self.spark, self.path("word_counts"), schema, ["word"], additive=True
        )
