"""Read and validate the raw training corpus: pipe-delimited phrase and label files with headers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tonewatch.functions import fields
from tonewatch.functions.labels import SENTIMENTS, is_valid_class
from tonewatch.sources.lines import read_lines
from tonewatch.storage import StoreFn, materialize

# Input format: the file name suffix of each file type, and the field delimiter.
PHRASE_FILE = "dictionary.txt"
LABEL_FILE = "sentiment_labels.txt"
SEPARATOR = "|"


@dataclass(frozen=True)
class ParsedCorpus:
    """A corpus split into valid phrases, valid labels and rejected lines."""

    phrases: DataFrame
    labels: DataFrame
    rejected: DataFrame


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Read delimited files with a header row.

    Without a schema, names come from the header and types are inferred, which costs an extra pass.
    Use this for trusted input, and :func:`validate_corpus_lines` to validate every line.
    """
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        header=True,
        sep=separator,
        escape='"',
    )


def read_corpus_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Recursively read all phrase and label files under ``corpus_dir`` as numbered lines."""
    glob_pattern = f"*{{{PHRASE_FILE},{LABEL_FILE}}}"
    return read_lines(
        spark, corpus_dir, recursiveFileLookup="true", pathGlobFilter=glob_pattern
    )


def parse_corpus_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``ok``, ``item_id``, ``text`` and ``label`` to the data lines of phrase and label files.

    ``ok`` is true if a line has two fields, an integer id and, in a label file, a numeric label.
    Otherwise the three parsed columns are null. Header lines and other files are filtered out.
    """
    is_phrase = col("file_name").endswith(PHRASE_FILE)
    is_label = col("file_name").endswith(LABEL_FILE)
    raw_id = fields.field("_fields", 0)
    raw_value = fields.field("_fields", 1)
    is_well_formed = col("_id").isNotNull() & (is_phrase | col("_label").isNotNull())
    return (
        lines_df.filter((col("line_no") > 1) & (is_phrase | is_label))
        .withColumn("_fields", fields.split_fields("line", SEPARATOR, 2))
        .withColumns({"_id": fields.to_integer(raw_id), "_value": raw_value})
        .withColumn("_label", when(is_label, fields.to_decimal("_value")))
        .select(
            *lines_df.columns,
            is_well_formed.alias("ok"),
            when(is_well_formed, col("_id")).alias("item_id"),
            when(is_well_formed & is_phrase, col("_value")).alias("text"),
            when(is_well_formed, col("_label")).alias("label"),
        )
    )


def validate_corpus_lines(
    lines_df: DataFrame,
    num_classes: int = len(SENTIMENTS),
    store_fn: StoreFn = materialize,
) -> ParsedCorpus:
    """Parse the lines once and split them into valid phrases, valid labels and rejected lines.
    Rejected lines keep their file name and line number and get a ``reason``."""
    rejection_reason = when(~col("ok"), "malformed").when(
        col("label").isNotNull() & ~is_valid_class("label", num_classes),
        "invalid_label",
    )
    parsed_df = store_fn(
        parse_corpus_lines(lines_df)
        .withColumn("reason", rejection_reason)
        .withColumn("line", when(col("reason").isNotNull(), col("line"))),
        "delivery",
    )
    valid_df = parsed_df.filter(col("reason").isNull())
    return ParsedCorpus(
        phrases=valid_df.filter(col("label").isNull()).select("item_id", "text"),
        labels=valid_df.filter(col("label").isNotNull()).select("item_id", "label"),
        rejected=parsed_df.filter(col("reason").isNotNull()).select(
            "file_name", "line_no", "line", "reason"
        ),
    )
