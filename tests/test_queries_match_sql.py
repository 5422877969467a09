"""Compare every query that has an exact result with an independent DuckDB SQL reference."""

import pytest

from tests.support import assert_matches_sql
from tonewatch.plans import (
    corpus,
    corpus_sql,
    logs,
    logs_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    text,
    text_sql,
    words,
    words_sql,
)

REFERENCE_SQL = {
    corpus.scan_delimited: corpus_sql.PARSED_LINES,
    corpus.load_training_files: corpus_sql.DELIVERED_CORPUS,
    corpus.rejected_corpus_lines: corpus_sql.REJECTED_LINES,
    corpus.join_labels: corpus_sql.LABELLED_PHRASES,
    corpus.audit_labels: corpus_sql.LABEL_FINDINGS,
    corpus.train_test_split: corpus_sql.SPLIT_EXAMPLES,
    corpus.class_profile: corpus_sql.CLASS_PROFILE,
    text.strip_punctuation: text_sql.STRIPPED_PHRASES,
    text.tokenize: text_sql.MESSAGE_TOKENS,
    text.remove_stop_words: text_sql.TOKENS_WITHOUT_STOP_WORDS,
    text.preprocess_text: text_sql.CLEANED_PHRASES,
    text.preprocess_text_unicode: text_sql.UNICODE_TERMS,
    text.explode_words: text_sql.LOGGED_PIECES,
    words.word_count: words_sql.WORD_COUNTS,
    words.top_words: words_sql.TOP_WORDS,
    words.top_words_by_class: words_sql.TOP_WORDS_BY_CLASS,
    words.vocabulary_by_min_count: words_sql.VOCABULARY_SIZES,
    words.embedding_coverage: words_sql.DAILY_COVERAGE,
    words.unknown_terms: words_sql.UNKNOWN_TERMS,
    logs.scan_prediction_logs: logs_sql.VALID_LOG_LINES,
    logs.skipped_log_lines: logs_sql.SKIPPED_LOG_LINES,
    logs.join_model_outputs: logs_sql.MODEL_COMPARISON,
    logs.preview_rows: logs_sql.LATEST_COMPARISONS,
    logs.model_agreement: logs_sql.CLASS_PAIRS,
    logs.agreement_by_day: logs_sql.DAILY_AGREEMENT,
    logs.disputed_texts: logs_sql.DISPUTED_TEXTS,
    logs.topic_sentiment_daily: logs_sql.TOPIC_SENTIMENT,
    logs.audit_logs: logs_sql.LOG_AUDIT,
    logs.log_gaps: logs_sql.LOG_GAPS,
    logs.batch_throughput: logs_sql.BATCH_HISTORY,
    logs.compact_logs: logs_sql.COMPACTED_LOGS,
    logs.compare_and_count_report: logs_sql.COMPARISON_WORD_COUNTS,
    logs.report_from_log_files: logs_sql.PAIRED_LOG_LINES,
    quality.weighted_f1: quality_sql.LOGGED_F1,
    quality.class_metrics: quality_sql.CLASS_METRICS,
    quality.f1_by_topic: quality_sql.F1_BY_TOPIC,
    quality.project_predictions: quality_sql.CORPUS_PREDICTIONS,
    quality.evaluate_saved_models: quality_sql.CORPUS_F1,
    quality.confusion_matrix: quality_sql.CORPUS_CONFUSION,
    quality.worst_errors: quality_sql.WORST_ERRORS,
    quality.confidence_calibration: quality_sql.CALIBRATION,
    quality.influential_terms: quality_sql.INFLUENTIAL_TERMS,
    quality.input_drift: quality_sql.DAILY_DRIFT,
    scoring.word2vec_embed: scoring_sql.MESSAGE_VECTORS,
    scoring.logreg_predict: scoring_sql.LOGREG_PREDICTIONS,
    scoring.forest_predict: scoring_sql.FOREST_PREDICTIONS,
    scoring.hashtag_sentiment: scoring_sql.HASHTAG_SENTIMENT,
    scoring.rescore_log: scoring_sql.CLASS_CHANGES,
    scoring.score_archive: scoring_sql.ARCHIVE_CLASSES,
    scoring.backfill_log: scoring_sql.COMPLETED_LOG,
    scoring.export_model_folders: scoring_sql.PROBABILITIES_PER_MODEL,
    streams.stream_score: streams_sql.LOGREG_LOG,
    streams.stream_score_once: streams_sql.DEDUPLICATED_FOREST_LOG,
    streams.stream_report: streams_sql.DISPUTED_WORD_COUNTS,
    streams.stream_daily_f1: streams_sql.DAILY_F1,
    streams.stream_sentiment_windows: streams_sql.HOURLY_SENTIMENT,
    streams.stream_trending_words: streams_sql.TRENDING_WORDS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, any_dir, query):
    assert_matches_sql(query(spark, any_dir), any_dir, REFERENCE_SQL[query])


def test_multi_model_logs_match_reference_sql(spark, any_dir):
    logs_df = streams.stream_multi_model(spark, any_dir)
    assert logs_df.filter("logged_at IS NULL").isEmpty()
    assert_matches_sql(logs_df.drop("logged_at"), any_dir, streams_sql.BOTH_MODELS_LOGS)
