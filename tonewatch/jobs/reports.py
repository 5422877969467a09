"""Export a comparison of both models' predictions and word counts for the compared messages."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators.logs import pair_by_occurrence, join_latest_predictions
from tonewatch.operators.words import word_counts
from tonewatch.sources.csv_files import export_csv, read_csv
from tonewatch.sources.log_files import parse_log_lines
from tonewatch.sources.prediction_logs import PredictionLog

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """DataFrames backed by the two CSV exports."""

    comparison: DataFrame
    word_counts: DataFrame


def report_on_logs(
    spark: SparkSession,
    logs: Mapping[str, PredictionLog],
    folder: str,
    *,
    single_file: bool = False,
) -> Report | None:
    """Export a report from logs with message ids. Writes nothing if any log does not exist."""
    missing_paths = [log.path for log in logs.values() if not log.exists(spark)]
    if missing_paths:
        logger.warning(
            "No report, because nothing has been logged to %s yet",
            ", ".join(missing_paths),
        )
        return None
    comparison = join_latest_predictions(
        {model: log.read(spark) for model, log in logs.items()}
    )
    return export_report(comparison, folder, single_file=single_file)


def report_on_log_lines(
    lines: DataFrame, folder: str, *, single_file: bool = False
) -> Report:
    """Export a report from raw log lines without message ids, skipping malformed lines."""
    comparison = pair_by_occurrence(parse_log_lines(lines).filter("ok"))
    return export_report(comparison, folder, single_file=single_file)


def export_report(
    comparison: DataFrame, folder: str, *, single_file: bool = False
) -> Report:
    """Overwrite the ``comparison`` and ``word_counts`` CSV exports in ``folder``.

    Words are counted from the exported comparison, so it is computed only once and both exports
    stay consistent even if the logs grow in the meantime.
    """

    def export_and_reload(df: DataFrame, name: str) -> DataFrame:
        export_csv(df, f"{folder}/{name}", single_file=single_file)
        return read_csv(df.sparkSession, f"{folder}/{name}", df.schema)

    exported = export_and_reload(comparison, "comparison")
    return Report(exported, export_and_reload(word_counts(exported), "word_counts"))
