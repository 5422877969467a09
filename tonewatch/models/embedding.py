"""Embed texts by averaging the word vectors of their terms."""

import copy
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    desc,
    length,
    lit,
    octet_length,
    posexplode,
    transform,
    xxhash64,
    zip_with,
)

from tonewatch.models.vector_buckets import (
    bucket_count,
    read_matching_buckets,
    write_buckets,
)
from tonewatch.models.word_filter import WordBloomFilter
from tonewatch.sources import tables
from tonewatch.storage import new_work_folder
from tonewatch.worker_memory import release_memory, chunk_list_array

VECTOR_SIZE = 50
# Memory budget per Python worker, covering the words, their index and their vectors.
MAX_BROADCAST_BYTES = 128 * 2**20
INDEX_BYTES_PER_WORD = 120
# A lookup needs tens of bytes per term, so batches of long texts are processed in chunks this size.
TERMS_PER_LOOKUP = 200_000


class Embedding:
    """A table of ``word`` and ``vector``. A text's vector is the sum of its term vectors divided by
    its total term count, so out-of-vocabulary terms shrink it; with no known terms it is zero.

    The table's size is measured on construction. A small table is broadcast once and texts are
    embedded without a shuffle. For a large table, the frequent words and a Bloom filter of the
    vocabulary are broadcast once, and only rare words are looked up with a join. Both strategies
    take the same inputs, write nothing to storage and produce the same results.
    """

    TABLE = "word_vectors"

    def __init__(
        self, vectors: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        count = (
            F.col("count") if "count" in vectors.columns else lit(None).cast("bigint")
        )
        self._counted = vectors.select("word", "vector", count.alias("count"))
        self._stored, self.vectors = vectors, self._counted.drop("count")
        word_bytes = octet_length("word") + INDEX_BYTES_PER_WORD + 4 * F.size("vector")
        self._words, size, total_bytes, self._buckets = vectors.agg(
            F.count("*"),
            F.max(F.size("vector")),
            F.sum(word_bytes),
            bucket_count(vectors),
        ).first()
        self.size = size or VECTOR_SIZE
        self.is_broadcast = (total_bytes or 0) <= max_broadcast_bytes
        self._picks_buckets = False
        local_df, bloom = self.vectors, None
        if not self.is_broadcast:
            # If the embedding has no counts, assume that shorter words are more frequent.
            by_frequency = self._counted.orderBy(desc("count"), length("word"), "word")
            local_df = by_frequency.limit(
                self._words * max_broadcast_bytes // (2 * total_bytes)
            )
            bloom = WordBloomFilter.build(self.vectors, self._words)
        self._local = _BroadcastVocabulary(
            vectors.sparkSession, local_df.toArrow(), self.size, bloom
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> Self:
        return cls(
            _read_vectors(spark, tables.get_table_path(folder, cls.TABLE)),
            max_broadcast_bytes,
        )

    def save(self, folder: str) -> None:
        """Overwrite the embedding in ``folder``, bucketing it by word if too large to broadcast."""
        if self.is_broadcast:
            tables.replace(self._counted, folder, self.TABLE)
        else:
            write_buckets(
                self._counted, self._words, tables.get_table_path(folder, self.TABLE)
            )

    def for_micro_batches(self) -> Self:
        """Return this embedding configured for many small batches. Each batch reads only the buckets
        that contain its rare words, at the cost of one extra pass over the batch.

        A large embedding that was not saved in buckets is first copied to a bucketed work table.
        """
        if self.is_broadcast:
            return self
        embedding = copy.copy(self)
        spark = self.vectors.sparkSession
        embedding._picks_buckets = True
        if self._buckets is None:
            path = new_work_folder(spark, "vector-buckets")
            write_buckets(self._counted, self._words, path)
            embedding._stored = _read_vectors(spark, path)
            (embedding._buckets,) = embedding._stored.agg(
                bucket_count(embedding._stored)
            ).first()
        return embedding

    @property
    def words(self) -> DataFrame:
        """The vocabulary for use in joins, with a broadcast hint if it is small enough."""
        words = self.vectors.select("word")
        return broadcast(words) if self.is_broadcast else words

    def embed(self, df: DataFrame) -> DataFrame:
        """Add ``known_terms`` and ``vector`` (doubles, never null) to a DataFrame with ``terms``.

        Streams must be embedded per micro-batch, as the streaming jobs do. Streaming DataFrames are
        rejected at any vocabulary size, so that a job cannot start failing when its vocabulary grows.
        """
        if df.isStreaming:
            raise ValueError(
                "Embed a stream batch by batch, with ScoringJob or in foreachBatch"
            )
        known_count = self._local.known_terms("terms")
        vector = self._local.mean_vector("terms")
        if self.is_broadcast:
            return df.withColumns({"known_terms": known_count, "vector": vector})
        combined = zip_with(
            vector, "_rare_sum", lambda common, rare: common + rare / F.size("terms")
        )
        return (
            df.join(self._rare_sums(df), xxhash64("terms") == F.col("_text"), "left")
            .withColumns(
                {
                    "known_terms": known_count + coalesce("_rare_terms", lit(0)),
                    "vector": coalesce(combined, vector),
                }
            )
            .drop("_text", "_rare_terms", "_rare_sum")
        )

    def vector_of(self, terms: Column) -> Column:
        """Return a text's vector as a streaming-compatible expression. Requires ``is_broadcast``."""
        if not self.is_broadcast:
            raise ValueError(
                "This embedding is too large to be looked up without a join"
            )
        return self._local.mean_vector(terms)

    def _rare_sums(self, df: DataFrame) -> DataFrame:
        """Return the count and vector sum of the rare words in each distinct text that has any.

        Frequent words make up most of any text and would skew the join, and out-of-vocabulary words
        would not match. Both are filtered out before the shuffle.
        """
        hashes = transform("terms", lambda term: xxhash64(term))
        exploded = posexplode(self._local.rare_terms("terms", hashes)).alias(
            "place", "word"
        )
        rare_df = df.select(xxhash64("terms").alias("_text"), exploded)
        vectors = self._stored
        if self._picks_buckets:
            vectors = read_matching_buckets(vectors, self._buckets, rare_df)
        return (
            rare_df.distinct()
            .join(vectors.select("word", "vector"), "word")
            .groupBy("_text")
            .agg(
                F.count("*").cast("int").alias("_rare_terms"),
                array(*(F.sum(F.col("vector")[i]) for i in range(self.size))).alias(
                    "_rare_sum"
                ),
            )
        )


def _read_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        f"{tables.SCHEMAS[Embedding.TABLE]}, count bigint"
    ).parquet(path)


class _BroadcastVocabulary:
    """UDFs that look up a terms column in a small broadcast table of word vectors.

    Spark's built-in functions have no hash lookup into a large literal, so these run on Arrow
    batches. Each worker builds the index when it first reads the broadcast and then caches it. The
    functions are nested so that they are pickled by value and workers need not import this package.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: pa.Table,
        size: int,
        vocabulary: WordBloomFilter | None,
    ):
        matrix = (
            pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, size)
        )
        index = {
            word: position for position, word in enumerate(table["word"].to_pylist())
        }
        vectors_bc = spark.sparkContext.broadcast(
            (index, np.ascontiguousarray(matrix.T))
        )
        bloom_bc = (
            spark.sparkContext.broadcast(vocabulary.blocks) if vocabulary else None
        )

        def lookup_terms(terms):
            """Return each term's text index and word index (-1 if absent), and the text lengths."""
            encoded = terms.flatten().dictionary_encode("encode")
            get_position = vectors_bc.value[0].get
            positions = np.array(
                [get_position(word, -1) for word in encoded.dictionary.to_pylist()],
                np.intp,
            )
            lengths = terms.value_lengths().fill_null(0).to_numpy()
            text_ids = np.repeat(np.arange(len(terms)), lengths)
            return text_ids, positions[encoded.indices.to_numpy()], lengths

        def apply_in_chunks(func, *columns):
            chunks = zip(
                *(chunk_list_array(col, TERMS_PER_LOOKUP) for col in columns),
                strict=True,
            )
            results = [func(*chunk) for chunk in chunks]
            if len(results) > 1:
                release_memory()
            return pa.concat_arrays(results)

        def count_known_terms(terms):
            text_ids, word_ids, _ = lookup_terms(terms)
            return pa.array(
                np.bincount(text_ids[word_ids >= 0], minlength=len(terms)), pa.int32()
            )

        def average_vectors(terms):
            text_ids, word_ids, lengths = lookup_terms(terms)
            text_ids, word_ids = text_ids[word_ids >= 0], word_ids[word_ids >= 0]
            # Sum one dimension at a time to keep memory proportional to the number of terms.
            sums = [
                np.bincount(text_ids, col[word_ids], len(terms))
                for col in vectors_bc.value[1]
            ]
            means = (np.array(sums) / np.maximum(lengths, 1)).T.ravel()
            return pa.ListArray.from_arrays(
                np.arange(len(terms) + 1, dtype=np.int32) * size, means
            )

        def filter_rare_terms(terms, hashes):
            text_ids, word_ids, _ = lookup_terms(terms)
            is_rare = (word_ids < 0) & WordBloomFilter(bloom_bc.value).may_hold(
                hashes.flatten().to_numpy()
            )
            offsets = np.searchsorted(
                text_ids[is_rare], np.arange(len(terms) + 1)
            ).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, terms.flatten().filter(is_rare))

        @arrow_udf("int")
        def known_terms(terms: pa.Array) -> pa.Array:
            return apply_in_chunks(count_known_terms, terms)

        @arrow_udf("array<double>")
        def mean_vector(terms: pa.Array) -> pa.Array:
            return apply_in_chunks(average_vectors, terms)

        @arrow_udf("array<string>")
        def rare_terms(terms: pa.Array, hashes: pa.Array) -> pa.Array:
            return apply_in_chunks(filter_rare_terms, terms, hashes)

        self.known_terms = known_terms
        self.mean_vector = mean_vector
        self.rare_terms = rare_terms
