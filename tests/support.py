"""Shared test helpers."""

import math
import os
import uuid
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tonewatch.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` plus an offset, e.g. ``timestamp_at(days=1, seconds=5)``."""
    return BASE_TIME + timedelta(**offset)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
    return connection


def read_data_files(directory: Path) -> dict[Path, bytes]:
    """Recursively read the part files under a directory and return their contents by path."""
    return {path: path.read_bytes() for path in directory.rglob("part-*")}


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as timezone-aware UTC values."""
    return _to_sorted_rows(df.toArrow())


def count_input_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of input records read by its Spark jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def assert_matches_sql(df: DataFrame, input_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result.

    Row order is ignored, and floats are compared with a tolerance of 1e-9.
    """
    expected = connect_duckdb(input_dir).sql(query).to_arrow_table()
    assert df.columns == expected.column_names
    assert_same_rows(rows_of(df), _to_sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert got == wanted or _is_close(got, wanted), f"{got} != {wanted}"


def weighted_f1(pairs: list[tuple[float, float]]) -> float:
    """Compute the weighted F1 of ``(label, prediction)`` pairs directly from its definition."""
    total = 0.0
    for label in {label for label, _ in pairs}:
        actual_count = sum(y_true == label for y_true, _ in pairs)
        predicted_count = sum(y_pred == label for _, y_pred in pairs)
        total += (
            actual_count
            * 2
            * pairs.count((label, label))
            / (actual_count + predicted_count)
        )
    return total / len(pairs)


def _to_sorted_rows(table) -> list[tuple]:
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(
        zip(*columns, strict=True), key=lambda row: [_sort_key(value) for value in row]
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(value):
    if isinstance(value, float):
        value = round(value, 7)
    return (value is not None, value if value is not None else 0)


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
