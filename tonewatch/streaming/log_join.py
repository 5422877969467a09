"""Stream-stream join of the prediction logs from two independent scorers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonewatch.functions.times import SECONDS_PER_HOUR, period_number
from tonewatch.operators.logs import MODELS, union_models
from tonewatch.operators.messages import deduplicate_within_batches
from tonewatch.streaming.append_table import AppendTable
from tonewatch.streaming.job import (
    TRIGGER_EVERY_TEN_SECONDS,
    StreamJob,
    Trigger,
    _temporary_session_defaults,
)

NUM_SALT_BUCKETS = 2
# Time bucket width as a multiple of the max wait. Wider buckets replicate fewer rows to a second one.
TIME_BUCKET_WAIT_MULTIPLIER = 8

_JOIN_STATE_DEFAULTS = {
    # Otherwise each state store in each partition preallocates several MB of disk on every start.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class LogJoin(StreamJob):
    """Appends a row whenever both models have logged a message within ``max_wait_hours`` of each
    other. Exact duplicates are dropped; a message replayed in a later batch produces more pairs.

    By default rows may arrive in any order, and state is never evicted. If each log is known to be
    ordered by ``logged_at`` to within ``max_disorder``, a watermark can bound the state: a row is
    evicted once the slower log has passed the end of its join window. Rows that exceed that bound
    are not joined; they are counted and available from :meth:`late`.

    To keep a frequently replayed message from skewing one task, the join key combines the message
    ID, a multi-day time bucket, and a cell in a ``salts`` by ``salts`` grid. Based on its timestamp
    hash, an entry from one log is replicated across a grid row and an entry from the other across
    a grid column, so each pair matches exactly once. Increasing ``salts`` spreads a hot key over
    more tasks, at the cost of keeping ``salts`` copies of every entry.
    """

    SCHEMA = (
        "message_id bigint, logreg_at timestamp, forest_at timestamp,"
        " logreg_class double, forest_class double"
    )

    def start(
        self,
        logs: Mapping[str, DataFrame],
        trigger: Trigger = TRIGGER_EVERY_TEN_SECONDS,
        max_wait_hours: int = 24,
        max_disorder: str | None = None,
        salts: int = NUM_SALT_BUCKETS,
    ) -> StreamingQuery:
        self._fix_settings(max_wait_hours=max_wait_hours, salts=salts)
        logreg_df, forest_df = (
            _deduplicate_log_entries(logs[model], model, max_disorder)
            for model in MODELS
        )
        max_wait = expr(f"INTERVAL {int(max_wait_hours)} HOURS")
        bucket_seconds = (
            max(1, TIME_BUCKET_WAIT_MULTIPLIER * max_wait_hours) * SECONDS_PER_HOUR
        )
        bucket_bounds = (
            period_number(col("logreg_at") + offset, bucket_seconds)
            for offset in (-max_wait, max_wait)
        )
        logreg_df = _replicate_to_salted_buckets(
            logreg_df, "logreg", sequence(*bucket_bounds), salts, (salts, 1)
        )
        forest_buckets = array(period_number("forest_at", bucket_seconds))
        forest_df = _replicate_to_salted_buckets(
            forest_df, "forest", forest_buckets, salts, (1, salts)
        )

        def within_max_wait(suffix: str) -> Column:
            logreg_time = col(f"logreg_{suffix}")
            return col(f"forest_{suffix}").between(
                logreg_time - max_wait, logreg_time + max_wait
            )

        key_conditions = (
            col(f"logreg_{c}") == col(f"forest_{c}") for c in ("id", "period", "cell")
        )
        joined_df = logreg_df.join(
            forest_df,
            [*key_conditions, within_max_wait("clock"), within_max_wait("at")],
        ).select(
            col("logreg_id").alias("message_id"),
            "logreg_at",
            "forest_at",
            "logreg_class",
            "forest_class",
        )
        append_batch = self._pairs.append
        if max_disorder is None:
            return self._start_batches(joined_df, append_batch, trigger)
        columns = (
            "message_id",
            "logged_at",
            "prediction",
            _watermark_event_time().alias("clock"),
        )
        input_df = union_models(
            {model: logs[model].select(*columns) for model in MODELS}
        )
        return self._start_keeping_late_rows(
            joined_df, input_df, "clock", append_batch, trigger
        )

    def read(self) -> DataFrame:
        return self._pairs.read().drop("batch")

    @property
    def _outputs(self) -> list[AppendTable]:
        return [self._pairs]

    @property
    def _pairs(self) -> AppendTable:
        return AppendTable(self.spark, self.path("pairs"), self.SCHEMA)

    def _start(self, writer: DataStreamWriter, trigger: Trigger) -> StreamingQuery:
        with _temporary_session_defaults(self.spark, _JOIN_STATE_DEFAULTS):
            return super()._start(writer, trigger)


def _replicate_to_salted_buckets(
    entries_df: DataFrame,
    model: str,
    time_buckets: Column,
    num_salts: int,
    strides: tuple[int, int],
) -> DataFrame:
    """Replicate each entry across its ``time_buckets`` and every cell in its row or column of the
    salt grid. ``strides`` gives the step between rows or columns, then between cells within one.
    """
    first_cell = pmod(xxhash64(f"{model}_at"), lit(num_salts)) * strides[0]
    cells = array(*(first_cell + i * strides[1] for i in range(num_salts)))
    entries_df = entries_df.withColumn(f"{model}_period", explode(time_buckets))
    return entries_df.withColumn(f"{model}_cell", explode(cells))


def _watermark_event_time() -> Column:
    # The initial watermark is the Unix epoch, so clamp event times to just after it to keep
    # earlier timestamps from being treated as late.
    return greatest("logged_at", timestamp_seconds(lit(1)))


def _deduplicate_log_entries(
    log_df: DataFrame, model: str, max_disorder: str | None
) -> DataFrame:
    entries_df = deduplicate_within_batches(log_df, ["message_id", "logged_at"]).select(
        col("message_id").alias(f"{model}_id"),
        col("logged_at").alias(f"{model}_at"),
        _watermark_event_time().alias(f"{model}_clock"),
        col("prediction").alias(f"{model}_class"),
    )
    if max_disorder is not None:
        entries_df = entries_df.withWatermark(f"{model}_clock", max_disorder)
    return entries_df.dropDuplicates([f"{model}_id", f"{model}_at", f"{model}_clock"])
