import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql.functions import col

from tests.awkward_tables import TEXTS
from tests.support import data_dir
from tonewatch.functions import text
from tonewatch.operators.cleaning import Cleaner

# Maps each input text to its expected (tokens, terms, pieces).
EXPECTED = {
    "This movie is NOT good!": (
        ["This", "movie", "is", "NOT", "good"],
        ["movie", "good"],
        ["This", "movie", "is", "NOT", "good"],
    ),
    "I don't like it.": (
        ["I", "dont", "like", "it"],
        ["dont", "like"],
        ["I", "don", "t", "like", "it"],
    ),
    "@bob loved it?": (
        ["", "bob", "loved", "it", ""],
        ["", "bob", "loved", ""],
        ["", "bob", "loved", "it"],
    ),
    None: ([""], [""], None),
    "": ([""], [""], [""]),
    "   ": ([""], [""], []),
    "?!": (["", ""], ["", ""], []),
    "It's the": (["Its", "the"], [], ["It", "s", "the"]),
    "end.Start 3.14": (
        ["endStart", "314"],
        ["endStart", "314"],
        ["end", "Start", "3", "14"],
    ),
    "café naïve": (["caf", "na", "ve"],) * 3,
    "snake_case 42": (["snake_case", "42"],) * 3,
    "\tTab lead": (["", "Tab", "lead"],) * 3,
    "Good good GOOD": (["Good", "good", "GOOD"],) * 3,
}


def create_texts_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def terms(spark, cleaner, value):
    return create_texts_df(spark, [value]).select(cleaner.terms()).first()[0]


def test_tokenizes_sample_texts(spark):
    cleaned_df = Cleaner.english().clean(create_texts_df(spark, EXPECTED))
    rows = cleaned_df.withColumn("pieces", text.pieces("text")).collect()
    assert {row.text: (row.tokens, row.terms, row.pieces) for row in rows} == EXPECTED


def test_stop_word_removal_matches_spark_ml(spark):
    cleaned_df = Cleaner.english().clean(create_texts_df(spark, TEXTS))
    remover = StopWordsRemover(inputCol="tokens", outputCol="expected", locale="en_US")
    assert (
        remover.transform(cleaned_df).filter(col("terms") != col("expected")).isEmpty()
    )


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("NOT a good Café!", ["not", "good", "café"]),
        ("ΟΔΟΣ İ", ["οδος", "i̇"]),
        ("café 日本語 ٣ ½ 🎉", ["café", "日本語", "٣"]),
        ("@the ?", []),
        (None, []),
    ],
)
def test_unicode_aware_cleaning(spark, value, expected):
    assert terms(spark, Cleaner.english().for_any_script(), value) == expected


def test_settings_support_sql_and_regex_special_characters(spark):
    cleaner = Cleaner(
        frozenset({"o'clock", "a\\b"}), punctuation="^]-\\", separators=" "
    )
    assert terms(spark, cleaner, "x^-]y O'clock") == ["xy"]
    assert terms(spark, Cleaner(cleaner.stop_words, "", " "), "a\\b c.") == ["c."]
    assert terms(spark, Cleaner(frozenset()), "the end") == ["the", "end"]


def test_save_and_load_preserve_settings(spark, tmp_path):
    cleaner = Cleaner.english().for_any_script()
    cleaner.save(spark, str(tmp_path))
    assert Cleaner.load(spark, str(tmp_path)) == cleaner


def test_loading_stop_words_without_settings_uses_defaults(spark):
    assert Cleaner.load(spark, data_dir("sf0.001")) == Cleaner.english()
