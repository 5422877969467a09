from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, repeat

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import data_dir
from tonewatch.llm.batches import BATCH_BYTES_SETTING, SLICE_BYTES, map_batches
from tonewatch.storage import materialize

SMALL_DATA_DIR = data_dir("sf0.001")
FOOTER = "Subscribe to our newsletter"
# Synthetic data: 100 is toxic, 102 is a near-duplicate of 101, the rest are clean or edge cases.
ROWS = [
    *((n, f"{generate_text(n, 100)}\n{FOOTER}", "abc"[n % 3]) for n in range(30)),
    (100, f"{generate_text(100, 60)} you stupid worthless idiot, you scum", "a"),
    (101, generate_text(101, 200), "b"),
    (102, f"{generate_text(101, 200)} more", "b"),
    *((200 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS[:6])),
    *[(None, generate_text(300, 50), "c")] * 2,
]


@pytest.fixture(scope="module")
def outputs(spark):
    docs_df = create_documents_df(spark, ROWS).withColumn(
        "n_chars", length("text").cast("long")
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, SMALL_DATA_DIR), name)
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(outputs):
    *earlier_outputs, _ = outputs.values()
    assert len({tuple(rows[0].__fields__) for rows in earlier_outputs}) == 1
    assert all(
        row["a.b"] == "a.b" and row["size"] == "size"
        for rows in earlier_outputs
        for row in rows
    )


def test_filters_drop_only_toxic_and_duplicate_content(outputs):
    assert ids(outputs["input"]) - ids(outputs["toxicity"]) == {100: 1}
    assert ids(outputs["line_dedup"]) == ids(outputs["toxicity"])
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text)
        for row in outputs["line_dedup"]
    )
    assert ids(outputs["line_dedup"]) - ids(outputs["ngram_jaccard_join"]) == {
        102: 1,
        None: 1,
    }


def test_source_mix_is_sampled_and_encoded_without_truncation(outputs):
    mixed_rows = outputs["source_mix"]
    assert {row[:3] for row in mixed_rows} <= {
        row[:3] for row in outputs["ngram_jaccard_join"]
    }
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
    assert [word_counts[source] for source in "abc"] == pytest.approx(
        [540, 1_080, 1_620], abs=110
    )
    assert max(ids(mixed_rows).values()) == 3 and not {200, 201, 202} & set(
        ids(mixed_rows)
    )

    encoded_rows = outputs["sentencepiece"]
    assert ids(encoded_rows) == ids(mixed_rows)
    assert all(row.n_tokens == len(row.ids) > 1 for row in encoded_rows)
    # Only a literal SentencePiece whitespace marker (U+2581) fails to round-trip.
    assert {row.doc_id for row in encoded_rows if not row.round_trips} == {205}


def test_stages_do_not_truncate_long_texts(spark):
    long_text = "\n".join(generate_text(n, 400) for n in range(500))
    # Synthetic data: the content that determines how each long text is filtered is at the very end.
    rows = [
        (1, f"{long_text}\n{FOOTER}"),
        (2, f"{long_text} you stupid worthless idiot, you scum"),
        (3, f"{long_text} more"),
        (4, "x" * 200_000),
        *((n, FOOTER) for n in range(5, 15)),
    ]
    docs_df = create_documents_df(spark, rows)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, SMALL_DATA_DIR), name)
        stage_outputs.append(docs_df.filter("doc_id < 5").orderBy("doc_id").collect())
    assert [list(ids(rows)) for rows in stage_outputs[:3]] == [
        [1, 3, 4],
        [1, 3, 4],
        [1, 4],
    ]
    assert all(rows[0].text == long_text for rows in stage_outputs[1:4])
    assert stage_outputs[4][0].n_tokens > 200_000 and all(
        row.round_trips for row in stage_outputs[4]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, name, stage):
    assert stage(spark, create_documents_df(spark, []), SMALL_DATA_DIR).collect() == []


def test_pipeline_end_to_end(spark):
    encoded_rows = corpus_pipeline.run(spark, SMALL_DATA_DIR).collect()
    toxic_labels = (
        spark.read.parquet(f"{SMALL_DATA_DIR}/labels.parquet")
        .filter("toxic = 1")
        .collect()
    )
    assert len(encoded_rows) > 100 and all(row.round_trips for row in encoded_rows)
    assert not set(ids(toxic_labels)) & set(ids(encoded_rows))


@pytest.mark.parametrize("own_limit", [None, 3 * SLICE_BYTES])
def test_arrow_batches_respect_byte_limit(spark, configure, own_limit):
    configure(BATCH_BYTES_SETTING, str(own_limit or 1))
    if own_limit is None:
        spark.conf.unset(BATCH_BYTES_SETTING)
    corpus_pipeline.encode_pieces(
        spark, create_documents_df(spark, ROWS), SMALL_DATA_DIR
    )

    texts_df = spark.range(0, 2_000, 1, 1).select(
        repeat(lit("word "), 2_000).alias("text")
    )
    sizes_df = map_batches(
        texts_df, lambda batches: ([[b.nbytes]] for b in batches), "bytes long"
    )
    max_bytes, total_bytes = sizes_df.agg(F.max("bytes"), F.sum("bytes")).first()
    assert (
        max_bytes == pytest.approx(own_limit or SLICE_BYTES, rel=0.02)
        and total_bytes >= 20_000_000
    )
