"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks."""

import heapq
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    xxhash64,
)

from tonewatch.llm.batches import (
    passthrough_columns,
    column,
    map_groups,
    pack_columns,
    text_or_empty,
)
from tonewatch.llm.bounded import broadcast_if_small
from tonewatch.session import create_literal_df
from tonewatch.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Weights are configured per source, so the number of sources is bounded.
MAX_SOURCES = 1_000_000
DOCUMENTS_PER_SHARD = 500
MAX_SHARDS_PER_SOURCE = 2**16
OUTPUT_COLUMNS = ("size", "source_size", "target", "taken")

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 16,
    seed: int = 42,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute how many words to sample from each document to match the source weights.

    Returns the ``keep`` columns with ``size``, ``source_size``, ``target`` and ``taken``, all
    measured in words.

    The total budget is ``total_share`` times the input word count. It is split across sources by
    ``weights``: either a mapping, where missing sources have weight 0, or a function that receives
    the sources in code point order with null last. Each ``target`` is capped at ``max_repeats``
    times its source's size, and the excess is redistributed to the other sources by weight.

    The budget is divided into blocks of ``block_words``, which are allocated first to sources and
    then to each source's shards. Each shard orders its documents pseudorandomly by ``seed`` and
    fills its quota from the start, wrapping around if needed. ``taken`` is the number of words
    sampled from a document: a multiple of its size, except for at most one document per shard.

    Null is treated as a regular source. A null or blank text has size 0 and is never sampled.
    Texts are never truncated and may span many blocks. Duplicate rows and rows with a null ID are
    treated as separate documents. Allocation ties go to the earlier source or shard. Empty input
    returns an empty result, and the output is deterministic.
    """
    spark = documents.sparkSession
    keep_cols = passthrough_columns(keep, OUTPUT_COLUMNS)
    sizes_df = documents.select(
        column(source_col).cast("string").alias("source"),
        regexp_count(text_or_empty(text_col), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        xxhash64(lit(seed), column(id_col), column(text_col)).alias("lot"),
        *(column(name).alias(f"kept_{i}") for i, name in enumerate(keep_cols)),
    )
    sizes_df = materialize(sizes_df, "sized-documents")

    plan = _plan_sources(sizes_df, weights, total_share, max_repeats, block_words)
    schema = "name string, number long, source_size long, target double, blocks long, shards long"
    sources_df = broadcast(create_literal_df(spark, plan, schema))
    sharded_df = sizes_df.join(
        sources_df, col("source").eqNullSafe(col("name"))
    ).withColumn("shard", pmod(xxhash64("lot"), "shards"))

    def compute_shard_quotas(groups: Iterable[pa.Table]) -> Iterator[tuple]:
        for group in groups:
            group = group.sort_by("shard")
            word_counts = group["words"].to_numpy()
            max_blocks = -(-max_repeats * word_counts // block_words)
            blocks = allocate_sainte_lague(
                word_counts, group["blocks"][0].as_py(), max_blocks
            )
            quotas = np.minimum(blocks * block_words, max_repeats * word_counts)
            yield group["number"].to_numpy(), group[
                "shard"
            ].to_numpy(), word_counts, quotas

    shard_sizes_df = sharded_df.groupBy("number", "blocks", "shard").agg(
        F.sum("size").alias("words")
    )
    quotas_df = map_groups(
        shard_sizes_df,
        "number",
        compute_shard_quotas,
        "number long, shard long, words long, quota long",
    )

    shard_window = Window.partitionBy("number", "shard").orderBy("lot", "size")
    word_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    full_epochs = expr("quota div greatest(words, 1)")
    remainder = col("quota") - full_epochs * col("words")
    sampled_words = full_epochs * col("size") + greatest(
        lit(0), least(remainder - word_offset, col("size"))
    )
    return sharded_df.join(quotas_df, ["number", "shard"]).select(
        *(col(f"kept_{i}").alias(name) for i, name in enumerate(keep_cols)),
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
    )


def sample_documents(
    documents: DataFrame,
    weights: Weights,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    **options: float,
) -> DataFrame:
    """Return the sampled rows with all columns, repeated as allocated by :func:`mix_sources`.

    Texts are never truncated, so fractional copies are rounded to the nearest integer. Rows with
    the same ID, source and text split their copies evenly. Only hashes and sizes are materialized.
    """
    row_key = xxhash64(column(id_col), column(source_col), text_or_empty(text_col))
    input_cols = column(source_col).alias("source"), column(text_col).alias("text")
    allocation_df = mix_sources(
        documents.select(row_key.alias("key"), *input_cols),
        weights,
        id_col="key",
        keep=["key"],
        **options,
    )
    copies_df = (
        allocation_df.groupBy("key")
        .agg(
            expr("(2 * sum(taken) + sum(size)) div greatest(2 * sum(size), 1)").alias(
                "copies"
            )
        )
        .filter(col("copies") > 0)
    )
    copies_df = broadcast_if_small(materialize(copies_df, "copies"))
    sampled_df = pack_columns(documents, key=row_key).join(copies_df, "key")
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def cyclic_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles through ``pattern`` in source order."""
    return lambda sources: [pattern[i % len(pattern)] for i in range(len(sources))]


def compute_capped_targets(
    weights: np.ndarray, total: float, limits: np.ndarray
) -> np.ndarray:
    """Split ``total`` by weight, redistributing any excess over ``limits`` to uncapped entries."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (total - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        over_limit = targets > limits
        if not over_limit.any():
            break
        targets[over_limit], is_active = limits[over_limit], is_active & ~over_limit
    return targets


def allocate_sainte_lague(
    votes: np.ndarray, seats: int, limits: np.ndarray
) -> np.ndarray:
    """Allocate each seat to the highest quotient ``votes / (2 * allocated + 1)``, up to ``limits``.

    Ties go to the earlier party. To avoid iterating over every seat, bisection finds a divisor and
    quotients well above it are allocated in bulk. Those near it are ranked as exact fractions.
    """
    limits = np.where(votes > 0, limits, 0).astype(np.int64)
    if limits.sum() <= seats:
        return limits

    def count_seats(divisor: float) -> np.ndarray:
        return np.minimum(np.ceil((votes / divisor - 1) / 2), limits).astype(np.int64)

    low, high = 0.0, 2.0 * votes.max()
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high) if count_seats(middle).sum() > seats else (low, middle)
        )
    # Floating-point error can only affect each party's last seat, so back off by one.
    allocated = np.maximum(count_seats(high) - 1, 0)

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party].item()) / (2 * allocated[party].item() + 1), party

    heap = sorted(map(make_heap_entry, np.flatnonzero(allocated < limits)))
    for _ in range(seats - allocated.sum()):
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        if allocated[party] < limits[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return allocated


def _plan_sources(
    sizes_df: DataFrame,
    weights: Weights,
    total_share: float,
    max_repeats: int,
    block_words: int,
) -> list[tuple]:
    """Return a (name, index, size, target, block count, shard count) tuple for each source."""
    totals = (
        sizes_df.groupBy("source")
        .agg(F.sum("size"), count("*"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES:,} sources; group them first"
        )
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [row[0] for row in totals]
    sizes, doc_counts = (np.array([row[i] for row in totals], np.int64) for i in (1, 2))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0.0) for name in names]
    )
    source_weights = np.array(source_weights, float)
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("Weights must be finite and not negative")

    targets = compute_capped_targets(
        source_weights, total_share * sizes.sum(), max_repeats * sizes
    )
    max_blocks = -(-max_repeats * sizes // block_words)
    blocks = allocate_sainte_lague(
        targets, round(targets.sum() / block_words), max_blocks
    )
    shard_counts = np.minimum(
        doc_counts // DOCUMENTS_PER_SHARD + 1, MAX_SHARDS_PER_SOURCE
    )
    columns = (values.tolist() for values in (sizes, targets, blocks, shard_counts))
    return list(zip(names, range(len(names)), *columns, strict=True))
