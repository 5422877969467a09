"""Word frequency and embedding vocabulary coverage queries over the message archive."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.models.embedding import Embedding
from tonewatch.operators import vocabulary, words
from tonewatch.operators.logs import get_latest_by_model
from tonewatch.operators.messages import once_each
from tonewatch.operators.neighbours import find_nearest_words
from tonewatch.plans.inputs import read_prediction_logs, load_cleaner, load_release
from tonewatch.sources import tables


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences in the raw text of all messages, including redeliveries."""
    return words.word_counts(tables.read(spark, data_dir, "messages"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in the archive."""
    return words.top_words(word_count(spark, data_dir)).select("rank", "word", "count")


def top_words_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per model and predicted class, excluding stop words."""
    predictions_df = get_latest_by_model(read_prediction_logs(spark, data_dir))
    return words.top_words_by_class(predictions_df, load_cleaner(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of the archive, using a fixed-size sketch."""
    return words.estimate_frequent_words(tables.read(spark, data_dir, "messages"))


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct words, to size the state of running word counts."""
    return words.estimate_vocabulary_growth(tables.read(spark, data_dir, "messages"))


def vocabulary_by_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary size of all phrases and messages at each minimum count threshold."""
    messages_df = once_each(tables.read(spark, data_dir, "messages"))
    texts_df = (
        tables.read(spark, data_dir, "phrases")
        .select("text")
        .union(messages_df.select("text"))
    )
    counts_df = vocabulary.term_counts(texts_df, load_cleaner(spark, data_dir).terms())
    return vocabulary.vocabulary_sizes(counts_df)


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's ten nearest neighbours by cosine similarity in the saved embedding."""
    return find_nearest_words(
        load_release(spark, data_dir, models=[]).embedding.vectors
    )


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved embedding's daily out-of-vocabulary rate on incoming messages."""
    release = load_release(spark, data_dir, models=[])
    messages_df = tables.read(spark, data_dir, "messages")
    return vocabulary.daily_coverage(
        messages_df, release.cleaner, release.embedding.words
    )


def unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 terms missing from the saved embedding, ranked by message count."""
    return vocabulary.unknown_terms(
        tables.read(spark, data_dir, "messages"),
        load_cleaner(spark, data_dir),
        tables.read(spark, data_dir, Embedding.TABLE),
    )
