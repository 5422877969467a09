"""Five-stage pipeline that turns raw documents into token ids for a training mix.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve their input columns. Edge cases are handled as in the underlying operators: null
text is treated as empty, ids may be null or duplicated, extra columns are passed through regardless
of their names, and empty input produces empty output.

Stages that process text in Python set an Arrow batch size limit on the session if it does not
already have one. :func:`run` restores the original setting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size, xxhash64

from tonewatch.llm import line_dedup, mixing, piece_encoding, shingle_join
from tonewatch.llm.batches import (
    BATCH_BYTES_SETTING,
    pack_columns,
    limit_arrow_batch_size,
    text_or_empty,
)
from tonewatch.llm.piece_model import PieceModel
from tonewatch.llm.queries import SOURCE_WEIGHTS, read
from tonewatch.llm.toxicity import ToxicityModel
from tonewatch.storage import Scratch, materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows get the same prediction. A score of exactly 0.5
    counts as toxic. Long texts are not truncated, and one abusive passage is enough to drop them.
    """
    limit_arrow_batch_size(spark)
    model = ToxicityModel.fit(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute ``n_chars``.

    No rows are dropped. Null texts and texts that lose all their lines become empty strings.
    Long texts are not truncated, and a line counts once per document however often it is repeated.
    """
    limit_arrow_batch_size(spark)
    cleaned_df = line_dedup.drop_repeated_lines(
        pack_columns(docs, "text", text=col("text")), keep=["row"]
    )
    updated_cols = {"text": col("text"), "n_chars": char_length("text").cast("long")}
    return cleaned_df.select(
        *(updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping each cluster's lowest id.

    Texts without words are never clustered and are all kept. Duplicate rows that contain words are
    reduced to one. Long texts are compared on all their shingles.
    """
    limit_arrow_batch_size(spark)
    return shingle_join.drop_near_duplicates(docs, ngram_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match source weights that cycle through 1, 2, 3.

    The output has about as many words as the input, with at most three copies of any row. Texts
    without words are dropped, and null is treated as a separate source. Long texts are never split,
    so a source may miss its target by half a document. Ties for a block go to the earlier source.
    """
    return mixing.sample_documents(docs, SOURCE_WEIGHTS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``n_tokens``, the SentencePiece ``ids`` and a ``round_trips``
    flag (whether the ids decode to the original text) for each row. Null or empty text encodes to
    just the EOS id. Long texts are encoded in full into one row, and duplicate rows are preserved.
    """
    limit_arrow_batch_size(spark)
    hashed_df = docs.select(
        "doc_id", "source", "text", xxhash64(text_or_empty("text")).alias("text_hash")
    )
    encoded_df = piece_encoding.encode(
        hashed_df,
        PieceModel.load(),
        keep=["doc_id", "source", "text_hash"],
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (xxhash64("decoded") == col("text_hash")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet."""
    docs = read(spark, sf_dir, "documents")
    original_limit = spark.conf.get(BATCH_BYTES_SETTING, None)
    try:
        with Scratch(spark, "corpus-pipeline") as scratch:
            for name, stage in STAGES[:-1]:
                docs = scratch.store(stage(spark, docs, sf_dir), name)
            name, stage = STAGES[-1]
            return materialize(stage(spark, docs, sf_dir), name)
    finally:
        if original_limit is None:
            spark.conf.unset(BATCH_BYTES_SETTING)
