"""Score texts by their likelihood under a unigram language model of subword pieces.

A text is modeled as a sequence of space-prefixed words followed by an end-of-sequence (EOS) token.
Its probability is the sum over all segmentations into pieces from an existing vocabulary. Pieces
never cross word boundaries, so the sum factorizes over words and the forward algorithm runs once
per distinct word.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from tonewatch.llm.batches import (
    Batches,
    passthrough_columns,
    column,
    map_batches,
    map_rows,
    lengths_to_offsets,
    parent_indices,
    slice_batches,
    split_words,
    text_or_empty,
    to_list_array,
)
from tonewatch.llm.bounded import collect_most_frequent
from tonewatch.llm.lattice import Lattice, PieceTrie
from tonewatch.llm.piece_model import BYTE, NORMAL, PieceModel
from tonewatch.operators.joins import spread_join
from tonewatch.storage import Scratch, materialize

# The most frequent short words are broadcast for map-side lookup. The rest go through a join.
MAX_COMMON_WORDS = 400_000
MAX_COMMON_WORD_BYTES = 32
# Number of batch slices a task pre-aggregates before emitting their word counts.
SLICES_PER_COUNT = 16
LATTICE_BYTES = 2**18
# Strength of the vocabulary prior relative to the corpus, as a total pseudo-count of pieces.
PRIOR_PIECES = 1_000
OUTPUT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_texts(
    documents: DataFrame,
    model: PieceModel,
    learn_from: Column | None = None,
    em_steps: int = 2,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return the ``keep`` columns and each text's log10 probability, one row per input row.

    Words are split on ASCII whitespace, with A-Z lowercased. Piece weights are initialized from
    ``model`` and re-estimated with ``em_steps`` iterations of expectation-maximization on the
    training rows: those where ``learn_from`` is true, or all by default. The vocabulary is fixed.

    - ``score``: the log marginal likelihood over all segmentations of the whole text.
    - ``base_score``: a baseline from a word-level unigram model with add-one smoothing.
    - ``n_tokens``: the number of words plus EOS; ``n_known``: how many occur in the training rows.
    - ``train_tokens``: the total number of tokens in the training rows.

    A null or blank text consists of EOS only. Texts and words have no length limit. Duplicate rows
    are each trained on and scored. Rows where ``learn_from`` is null are excluded from training;
    with no training rows, the prior weights are used. Empty input returns an empty result.
    """
    keep_cols = passthrough_columns(keep, OUTPUT_COLUMNS)
    keep_aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    texts_df = documents.select(
        text_or_empty(text_col).alias("text"),
        (lit(True) if learn_from is None else learn_from.eqNullSafe(True)).alias(
            "learns"
        ),
        *(
            column(name).alias(alias)
            for name, alias in zip(keep_cols, keep_aliases, strict=True)
        ),
    )
    trie = PieceTrie.of(model)
    with Scratch(documents.sparkSession, "lm-scoring") as scratch:
        counts_df = scratch.store(_count_words(texts_df), "word-counts")
        train_counts_df = counts_df.filter(col("learned") > 0)
        eos_count = texts_df.filter("learns").count()
        train_tokens, vocab_size = train_counts_df.agg(
            coalesce(F.sum("learned"), lit(0)), count("*")
        ).first()
        train_tokens, vocab_size = train_tokens + eos_count, vocab_size + (
            eos_count > 0
        )

        log_probs = prior_weights(model)
        prior_counts = PRIOR_PIECES * np.exp(log_probs)
        for _ in range(em_steps if eos_count else 0):
            piece_counts = (
                _expected_counts(train_counts_df, trie, log_probs) + prior_counts
            )
            piece_counts[model.end_id] += eos_count
            log_probs = _normalized_logs(piece_counts)

        word_scores_df = scratch.store(
            _score_words(counts_df, trie, log_probs), "word-scores"
        )
        short_words_df = word_scores_df.filter(
            octet_length("word") <= MAX_COMMON_WORD_BYTES
        )
        common_words = collect_most_frequent(short_words_df, "seen", max_common_words)
        partial_df = _score_common_words(texts_df, common_words, keep_aliases)
        partial_df = scratch.store(
            partial_df.withColumn("row", monotonically_increasing_id()), "texts"
        )
        rare_words_df = partial_df.select("row", explode("rare").alias("word"))
        rare_scores_df = (
            spread_join(rare_words_df, word_scores_df.drop("seen"), "word")
            .groupBy("row")
            .agg(
                count_if(col("learned") > 0).alias("rare_known"),
                F.sum(log10(col("learned") + 1)).alias("rare_base"),
                F.sum("score").alias("rare_score"),
            )
        )
        n_tokens = col("n_words") + 1
        log_count_sum = col("base") + col("rare_base") + math.log10(eos_count + 1)
        score = (
            col("score") + col("rare_score") + log_probs[model.end_id] / math.log(10)
        )
        result_df = (
            partial_df.drop("rare")
            .join(rare_scores_df, "row", "left")
            .fillna(0, ["rare_known", "rare_base", "rare_score"])
            .select(
                *(
                    col(alias).alias(name)
                    for name, alias in zip(keep_cols, keep_aliases, strict=True)
                ),
                n_tokens.alias("n_tokens"),
                (col("known") + col("rare_known") + int(eos_count > 0)).alias(
                    "n_known"
                ),
                lit(train_tokens).cast("long").alias("train_tokens"),
                (
                    log_count_sum - n_tokens * math.log10(train_tokens + vocab_size + 1)
                ).alias("base_score"),
                score.alias("score"),
            )
        )
        return materialize(result_df, "lm-scores")


def prior_weights(model: PieceModel) -> np.ndarray:
    """Return each piece's prior natural log probability, derived from the vocabulary alone.

    Unigram model scores are already log probabilities. BPE scores only rank the pieces, so they
    are converted to probabilities with Zipf's law. Byte pieces and EOS get the same weight as the
    rarest normal piece.
    """
    is_normal = model.kinds == NORMAL
    weights = np.zeros(len(model.kinds))
    scores = model.scores[is_normal]
    ranks = np.argsort(np.argsort(-scores, kind="stable"))
    weights[is_normal] = np.exp(scores) if model.is_unigram else 1 / (ranks + 1)
    weights[model.kinds == BYTE] = weights[model.end_id] = weights[is_normal].min()
    return _normalized_logs(weights)


def _normalized_logs(weights: np.ndarray) -> np.ndarray:
    return np.log(
        weights / weights.sum(), out=np.full(len(weights), -np.inf), where=weights > 0
    )


def _count_words(texts_df: DataFrame) -> DataFrame:
    """Count each ``word`` across all rows (``seen``) and across training rows (``learned``)."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.Array]:
        grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
        sums = grouped.aggregate([("seen", "sum"), ("learned", "sum")])
        return [
            sums[name].combine_chunks() for name in ("word", "seen_sum", "learned_sum")
        ]

    def count_partition(batches: Batches) -> Iterator[list]:
        tables = []
        for batch in slice_batches(batches, "text"):
            words = split_words(pc.ascii_lower(batch["text"]))
            is_train = batch["learns"].to_numpy(zero_copy_only=False)[
                parent_indices(words.offsets)
            ]
            total_counts = np.bincount(words.codes, minlength=len(words.distinct))
            train_counts = np.bincount(
                words.codes[is_train], minlength=len(words.distinct)
            )
            tables.append(
                pa.table(
                    {
                        "word": words.distinct,
                        "seen": total_counts,
                        "learned": train_counts,
                    }
                )
            )
            if len(tables) == SLICES_PER_COUNT:
                yield merge_counts(tables)
                tables = []
        if tables:
            yield merge_counts(tables)

    partial_counts_df = map_batches(
        texts_df.select("text", "learns"),
        count_partition,
        "word string, seen long, learned long",
    )
    # Counts are already pre-aggregated per task, so shuffle without another map-side aggregation.
    by_word = partial_counts_df.repartition("word").groupBy("word")
    return by_word.agg(F.sum("seen").alias("seen"), F.sum("learned").alias("learned"))


def _expected_counts(
    train_counts_df: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Batches) -> Iterator[tuple]:
        piece_counts = np.zeros(len(log_probs))
        for batch in slice_batches(batches, "word", LATTICE_BYTES):
            piece_counts += Lattice(batch["word"], trie).expected_counts(
                log_probs, batch["learned"].to_numpy()
            )
        yield np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]

    partial_counts_df = map_batches(
        train_counts_df.select("word", "learned"), run_e_step, "piece long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_probs)
    )


def _score_words(
    counts_df: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> DataFrame:
    def score_partition(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "word", LATTICE_BYTES):
            yield [
                *batch.columns,
                Lattice(batch["word"], trie).log_marginals(log_probs) / math.log(10),
            ]

    return map_batches(
        counts_df, score_partition, "word string, seen long, learned long, score double"
    )


def _score_common_words(
    texts_df: DataFrame, common_words: pa.Table, keep: Sequence[str]
) -> DataFrame:
    """Sum each text's scores over its common words, and list the remaining words in ``rare``."""
    train_counts = common_words["learned"].to_numpy()
    # The last row is an all-zero sentinel for words missing from the lookup table.
    word_stats = np.column_stack(
        [train_counts > 0, np.log10(train_counts + 1), common_words["score"].to_numpy()]
    )
    word_stats = np.vstack([word_stats, np.zeros(3)])
    broadcast_lookup = texts_df.sparkSession.sparkContext.broadcast(
        (common_words["word"].combine_chunks(), word_stats.T.copy())
    )

    def score_batch(texts: pa.Array) -> tuple:
        (vocabulary, stat_arrays), words = broadcast_lookup.value, split_words(
            pc.ascii_lower(texts)
        )
        # Build the hash table on the batch's distinct words, since they are the smaller side.
        match_indices = (
            pc.index_in(vocabulary, value_set=words.distinct).fill_null(-1).to_numpy()
        )
        vocab_ids = np.full(len(words.distinct) + 1, len(vocabulary))
        vocab_ids[match_indices] = np.arange(len(vocabulary))
        vocab_ids, row_indices = vocab_ids[words.codes], parent_indices(words.offsets)
        n_known, log_count_sum, score = (
            np.bincount(row_indices, stat[vocab_ids], len(texts))
            for stat in stat_arrays
        )
        is_rare = vocab_ids == len(vocabulary)
        rare_words = to_list_array(
            lengths_to_offsets(is_rare)[words.offsets],
            words.distinct.take(words.codes[is_rare]),
        )
        return (
            np.diff(words.offsets),
            n_known.astype(np.int64),
            log_count_sum,
            score,
            rare_words,
        )

    schema = "n_words long, known long, base double, score double, rare array<string>"
    return map_rows(texts_df, [col("text")], lambda: score_batch, schema, keep)
