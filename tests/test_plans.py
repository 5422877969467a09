"""Physical plan tests: column pruning, predicate pushdown, shuffle counts and Python UDFs."""

import re

import pytest

from tests.support import data_dir
from tonewatch.plans import corpus, logs, quality, scoring, text, words

# Maximum number of shuffles per query when no table is small enough to broadcast.
EXPECTED_SHUFFLES = {
    text.preprocess_text: 0,
    text.explode_words: 0,
    corpus.scan_delimited: 0,
    words.word_count: 1,
    words.top_words: 1,
    scoring.logreg_predict: 1,
    scoring.word2vec_embed: 1,
    corpus.join_labels: 2,
    corpus.audit_labels: 2,
    logs.join_model_outputs: 2,
    logs.disputed_texts: 3,
    logs.topic_sentiment_daily: 4,
    logs.scoring_latency_quantiles: 4,
    quality.weighted_f1: 5,
}


@pytest.fixture
def plan_of(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(query):
        query(spark, data_dir("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_plan_limits_shuffles_and_avoids_cross_joins_and_row_udfs(plan_of, query):
    plan = plan_of(query)
    assert len(re.findall(r"\bExchange ", plan)) <= EXPECTED_SHUFFLES[query]
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython|BroadcastExchange", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        logs.model_agreement,
        logs.audit_logs,
        logs.topic_sentiment_daily,
        quality.f1_by_topic,
    ],
    ids=lambda query: query.__name__,
)
def test_unused_text_column_is_pruned(plan_of, query):
    read_schemas = re.findall(r"ReadSchema: (.*)", plan_of(query))
    assert read_schemas and not any("text" in schema for schema in read_schemas)


def test_text_is_cleaned_once_and_classifiers_share_one_udf_call(plan_of):
    plan = plan_of(quality.confusion_matrix)
    assert plan.count("ArrowEvalPython") == plan.count("regexp_replace") == 1


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "StringContains(text,#)" in plan_of(scoring.hashtag_sentiment)
    assert "In(label, [0.0,1.0,2.0])" in plan_of(corpus.train_test_split)
    assert "EqualTo(is_committed,true)" in plan_of(logs.skipped_log_lines)


def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(words.top_words_by_class))
