"""Queries that load, validate and split the training corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tonewatch.jobs.training import load_corpus
from tonewatch.operators import corpus
from tonewatch.plans.inputs import (
    read_phrase_examples,
    read_phrase_tables,
    load_cleaner,
)
from tonewatch.sources import tables
from tonewatch.sources.corpus_files import parse_corpus_lines, validate_corpus_lines
from tonewatch.storage import new_work_folder


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the source files into typed columns; ``ok`` is false if malformed."""
    return parse_corpus_lines(tables.read(spark, data_dir, "corpus_lines")).drop("line")


def load_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled corpus from the source files, writing bad lines to a quarantine table."""
    lines_df = tables.read(spark, data_dir, "corpus_lines")
    return load_corpus(lines_df, new_work_folder(spark, "quarantine"))


def rejected_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that training quarantines, with their file, line number and ``reason``."""
    return validate_corpus_lines(tables.read(spark, data_dir, "corpus_lines")).rejected


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join phrases to labels on their id, without validation or deduplication."""
    return corpus.join_labels(*read_phrase_tables(spark, data_dir))


def audit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what joining phrases to labels would drop, duplicate or leave with an invalid class."""
    return corpus.audit_labels(*read_phrase_tables(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every example with its ``side``: ``train`` for about 90% of ids, else ``test``."""
    split = when(corpus.is_held_out("item_id"), "test").otherwise("train")
    return read_phrase_examples(spark, data_dir).withColumn("side", split)


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's example count, share and term statistics after text cleaning."""
    counted_df = corpus.build_counted_examples(*read_phrase_tables(spark, data_dir))
    return corpus.profile_classes(counted_df, load_cleaner(spark, data_dir))
