"""Queries that run each operator with production settings on a directory of Parquet tables.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id`` and ``toxic``;
``embeddings`` has ``vec_id``, ``embedding`` and ``label``; ``pages`` has ``page_id``, ``url`` and
``html``. These queries return hashes of texts and token ids; the operators return the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, element_at, sha2, size

from tonewatch.llm import (
    capture_index,
    licenses,
    line_dedup,
    lm_scoring,
    mixing,
    piece_encoding,
    shingle_join,
    vector_dedup,
    vector_search,
    warc,
)
from tonewatch.llm.infilling import FillInMiddle
from tonewatch.llm.piece_model import PieceModel
from tonewatch.llm.toxicity import ToxicityModel
from tonewatch.sources.tables import get_table_path
from tonewatch.storage import new_work_folder

SOURCE_WEIGHTS = mixing.cyclic_weights(1, 2, 3)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity >= 0.98 and mark which to keep."""
    return vector_dedup.cluster_embeddings(read(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized data mixture, with
    source weights cycling through 1, 2, 3 and at most three epochs per source."""
    return mixing.mix_sources(read(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and hash the remaining text."""
    cleaned_df = line_dedup.drop_repeated_lines(read(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product.

    Components are quantised to steps of 1/256, and self-matches are excluded.
    """
    embeddings_df = read(spark, data_dir, "embeddings")
    return vector_search.top_inner_products(
        embeddings_df, embeddings_df.filter(col("vec_id") % 50 == 0)
    )


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a subword model trained on 6 of 7 folds."""
    documents_df = read(spark, data_dir, "documents").select(
        "doc_id", "text", (_fold(7) == 2).alias("held_out")
    )
    return lm_scoring.score_texts(
        documents_df, PieceModel.load(), ~col("held_out"), keep=["doc_id", "held_out"]
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared licences and their most restrictive category."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning token counts, hashes and byte coverage."""
    documents_df = read(spark, data_dir, "documents")
    encoded_df = piece_encoding.encode(documents_df, PieceModel.load(), round_trip=True)
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("ends", -1) - element_at("starts", 1))
        .cast("long")
        .alias("covered_bytes"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a classifier trained on 4 of 5 folds."""
    documents_df = read(spark, data_dir, "documents")
    is_held_out = _fold(5) == 0
    model = ToxicityModel.fit(
        documents_df, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(
        documents_df.select("doc_id", "text", is_held_out.alias("held_out")),
        keep=["doc_id", "held_out"],
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have Jaccard similarity >= 0.85."""
    return shingle_join.jaccard_classes(read(spark, data_dir, "documents"), 4, 0.85)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, and read those back as capture histories in URL order."""
    archive_dir = new_work_folder(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    payload_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return capture_index.build_capture_histories(spark, archive_dir).select(
        *payload_cols, "url_key", "position", "capture_number"
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform to half of the documents, then restore them all."""
    infilling = FillInMiddle()
    restored_text = infilling.restore(col("output"), col("form"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored_text, 256),
    }
    transformed_df = infilling.transform(read(spark, data_dir, "documents"))
    return transformed_df.withColumns(digests).drop("output")


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
