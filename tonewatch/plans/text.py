"""Text cleaning and tokenization queries, covering individual steps and the full pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, size

from tonewatch.functions import text
from tonewatch.plans.inputs import read_prediction_logs, load_cleaner
from tonewatch.sources import tables


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the punctuation removal step of text cleaning to each phrase."""
    phrases = tables.read(spark, data_dir, "phrases")
    return phrases.select("item_id", text.strip_punctuation("text").alias("stripped"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message into an ordered array of tokens."""
    messages = tables.read(spark, data_dir, "messages")
    return messages.select("message_id", text.tokenize("text").alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each message's tokens and count how many were ``removed``."""
    stop_words = load_cleaner(spark, data_dir).stop_words
    return (
        tokenize(spark, data_dir)
        .withColumn("terms", text.drop_stop_words("tokens", stop_words))
        .select(
            "message_id", "terms", (size("tokens") - size("terms")).alias("removed")
        )
    )


def preprocess_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``tokens`` and ``terms`` to each phrase, preprocessed as for training and scoring."""
    return load_cleaner(spark, data_dir).clean(tables.read(spark, data_dir, "phrases"))


def preprocess_text_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's terms with the Unicode-aware cleaner, which also keeps negations."""
    cleaner = load_cleaner(spark, data_dir).for_any_script()
    messages = tables.read(spark, data_dir, "messages")
    return messages.select("message_id", cleaner.terms().alias("terms"))


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each logged text into one row per token, with its zero-based ``position``."""
    log = read_prediction_logs(spark, data_dir)["logreg"]
    exploded_tokens = posexplode(text.pieces("text")).alias("position", "word")
    return log.select("message_id", "logged_at", exploded_tokens)
