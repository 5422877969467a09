"""Text cleaning shared by training and scoring."""

from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_remove, lower

from tonewatch import storage
from tonewatch.functions import text as text_functions
from tonewatch.sources import tables

# The stop word list is embedded in the query plan, so its size is capped.
MAX_STOP_WORDS = 100_000
NEGATIONS = frozenset({"no", "nor", "not"})


@dataclass(frozen=True)
class Cleaner:
    """Tokenizes text and removes stop words to produce the terms used as model input.

    An embedding only recognizes terms cleaned the same way as its training text, so the cleaner is
    saved with the models. By default, case is preserved, tokens contain only ASCII letters, and the
    empty token produced by a leading or trailing separator is kept as a regular term.
    """

    stop_words: frozenset[str]
    punctuation: str = text_functions.PUNCTUATION
    separators: str = text_functions.ASCII_SEPARATORS
    lowercase: bool = False
    drop_empty: bool = False

    @classmethod
    def english(cls) -> Self:
        """Create the default cleaner with Spark's English stop words. Requires an active session."""
        return cls(frozenset(StopWordsRemover.loadDefaultStopWords("english")))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        words = tables.read_small_table(spark, folder, "stop_words", MAX_STOP_WORDS)[
            "word"
        ]
        settings = {}
        if storage.exists(spark, tables.get_table_path(folder, "cleaning")):
            (settings,) = tables.read_small_table(
                spark, folder, "cleaning", 1
            ).to_pylist()
        return cls(frozenset(words.to_pylist()), **settings)

    def save(self, spark: SparkSession, folder: str) -> None:
        settings = {
            name: value for name, value in vars(self).items() if name != "stop_words"
        }
        words = pa.table({"word": pa.array(sorted(self.stop_words), pa.string())})
        tables.replace_small(spark, words, folder, "stop_words")
        tables.replace_small(
            spark, pa.Table.from_pylist([settings]), folder, "cleaning"
        )

    def for_any_script(self) -> Self:
        """Return a Unicode-aware copy that lowercases, drops empty terms and keeps negations."""
        return replace(
            self,
            stop_words=self.stop_words - NEGATIONS,
            separators=text_functions.UNICODE_SEPARATORS,
            lowercase=True,
            drop_empty=True,
        )

    def tokens(self, text: Column | str = "text") -> Column:
        stripped = text_functions.strip_punctuation(text, self.punctuation)
        tokens = text_functions.tokenize(
            lower(stripped) if self.lowercase else stripped, self.separators
        )
        return array_remove(tokens, "") if self.drop_empty else tokens

    def terms(self, text: Column | str = "text") -> Column:
        return text_functions.drop_stop_words(self.tokens(text), self.stop_words)

    def content_words(self, text: Column | str = "text") -> Column:
        """Split raw text into words without stripping punctuation first, then remove stop words."""
        return text_functions.drop_stop_words(
            text_functions.words(text), self.stop_words
        )

    def clean(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add non-null ``tokens`` and ``terms`` columns, preserving all rows and columns."""
        return df.withColumn("tokens", self.tokens(text_col)).withColumn(
            "terms", text_functions.drop_stop_words("tokens", self.stop_words)
        )
