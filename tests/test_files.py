"""Tests for reading and writing delimited files. The malformed lines are synthetic."""

import csv
import io
import random

import pytest

from tests.awkward_tables import TEXTS
from tests.support import timestamp_at, rows_of
from tonewatch.functions import fields
from tonewatch.sources.corpus_files import read_delimited
from tonewatch.sources.csv_files import export_csv, read_csv
from tonewatch.sources.lines import read_lines
from tonewatch.sources.log_files import count_skipped, parse_log_lines, read_log_lines
from tonewatch.streaming.job import TRIGGER_AVAILABLE_NOW

PHRASES_CSV = 'ItemID|SentimentText\n1|A warm, funny film\n2|Dull\n3|"good | ""bad"""\n4|No label\n'
LABELS = "ItemID|label\n1|2\n2|0\n3|1\n5|0\n"


def generate_random_texts(count, alphabet):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(count)]


def test_split_fields_parses_csv_writer_output(spark):
    values = generate_random_texts(900, 'ab |,"\\\té')
    records = [values[start : start + 3] for start in range(0, len(values), 3)]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|", lineterminator="\n").writerows(records)
    lines_df = spark.createDataFrame(
        [(line,) for line in buffer.getvalue().splitlines()], ["line"]
    )

    fields_col = fields.split_fields("line", "|", 3)
    parsed_df = lines_df.select(
        *(fields.field(fields_col, position) for position in range(3))
    )
    assert [list(row) for row in parsed_df.collect()] == records


@pytest.mark.parametrize(
    "line", ["", "a", "a|b|c", 'a|"b', 'a|"b"c', 'a|b|"c', 'a||"c', '"a|b"']
)
def test_split_fields_returns_null_for_malformed_line(spark, line):
    lines_df = spark.createDataFrame([(line,)], ["line"])
    assert lines_df.select(fields.split_fields("line", "|", 2)).first()[0] is None


def test_read_delimited_infers_schema_unless_provided(spark, tmp_path):
    (tmp_path / "phrases.txt").write_text(PHRASES_CSV)
    inferred_df = read_delimited(spark, str(tmp_path))
    assert inferred_df.dtypes == [("ItemID", "int"), ("SentimentText", "string")]
    typed_df = read_delimited(spark, str(tmp_path), "item_id bigint, text string")
    assert typed_df.dtypes == [("item_id", "bigint"), ("text", "string")]
    assert rows_of(typed_df) == rows_of(inferred_df)
    assert (3, 'good | "bad"') in rows_of(typed_df)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "300")
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 501)]
    for name in ("one", "two"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")

    numbered_lines = rows_of(read_lines(spark, str(tmp_path)))
    assert [row[1:] for row in numbered_lines] == list(enumerate(lines, 1)) * 2


def test_reads_only_committed_files_from_streaming_log(spark, tmp_path):
    input_dir = tmp_path / "arriving"
    log_dir = tmp_path / "log"
    input_dir.mkdir()
    (input_dir / "lines").write_text(
        '2025-03-01T00:00:01.500Z,"dull, dull",0.0\n2025-03-01T00:\n'
    )
    writer = spark.readStream.text(str(input_dir)).writeStream.format("text")
    writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
    writer.trigger(**TRIGGER_AVAILABLE_NOW).start(str(log_dir)).awaitTermination()
    (log_dir / "part-failed.csv").write_text(
        "2025-03-01T00:00:02.000Z,never committed,1.0\n"
    )

    parsed_df = parse_log_lines(read_log_lines(spark, {"logreg": str(log_dir)}))

    valid_df = parsed_df.filter("ok").select("model", "logged_at", "text", "prediction")
    assert rows_of(valid_df) == [
        ("logreg", timestamp_at(seconds=1.5), "dull, dull", 0.0)
    ]
    assert rows_of(count_skipped(parsed_df)) == [("logreg", 2, 1)]


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_export_round_trips(spark, tmp_path, single_file):
    texts = TEXTS + generate_random_texts(500, 'a ,"\\\r\n\t#﻿\x00')
    records = [
        (
            text,
            None if number % 5 == 0 else number,
            timestamp_at(microseconds=number * 1001),
        )
        for number, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        records, "text string, id bigint, time timestamp"
    ).repartition(4)

    export_csv(df, str(tmp_path), single_file=single_file)

    assert rows_of(read_csv(spark, str(tmp_path), df.schema)) == rows_of(df.fillna(""))
    assert len(list(tmp_path.glob("*.csv"))) == (1 if single_file else 4)


def test_csv_export_overwrites_previous_output_and_omits_header(spark, tmp_path):
    export_csv(spark.range(100), str(tmp_path))
    export_csv(spark.range(2), str(tmp_path), single_file=True)
    (file,) = tmp_path.glob("*.csv")
    assert sorted(csv.reader(file.read_text().splitlines())) == [["0"], ["1"]]
