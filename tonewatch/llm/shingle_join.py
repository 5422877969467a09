"""Exact Jaccard similarity join on word n-grams, computed as a blocked sparse matrix product.

If A is the text-by-n-gram incidence matrix, ``A @ A.T`` gives the overlap of every pair. Bounds
derived from the set sizes restrict that product to small blocks without missing any link:

1. Prefix filtering: n-grams are globally ordered, with frequent ones last. Two linked sets must
   share several n-grams in their *prefixes*, so only those matrix columns are shuffled.
2. Blocking: each column shared by two prefixes takes the key of one of its texts as its block key.
   Near-duplicates share most columns, so each is assigned to very few blocks.
3. Pruning: texts with too few shared columns are dropped. The rest skip blocks where their overlap
   is only incidental, giving up no more columns than the bound allows.
4. Verification: within each block, the full sets are multiplied tile by tile and the exact overlaps
   are checked against the threshold.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tonewatch.llm import copies, tiles
from tonewatch.llm.batches import (
    Batches,
    column,
    from_list_array,
    map_batches,
    map_groups,
    map_rows,
    lengths_to_offsets,
    parent_indices,
    pack_columns,
    concat_ranges,
    run_boundaries,
    mix64,
    slice_batches,
    split_words,
    text_or_empty,
    to_list_array,
)
from tonewatch.llm.bounded import collect_most_frequent
from tonewatch.operators.joins import fits_broadcast, lookup_join_wide
from tonewatch.operators.key_filter import KeyBloomFilter
from tonewatch.storage import Scratch, materialize

# Number of frequent n-grams to broadcast. Affects performance only, never the result.
MAX_FREQUENT_NGRAMS = 500_000
POSTINGS_PER_BUCKET = 250_000
TEXTS_PER_TILE = 1_000
NGRAMS_PER_TILE = 500_000
# Approximate number of duplicates of one row sent to each task when full rows are shuffled.
TEXTS_PER_TASK = 20_000
# Extend prefixes by 1/SPARE_PART of the minimum overlap so incidental overlaps can be ignored.
SPARE_PART = 20
# A bitmap indexed by these low hash bits lets most n-grams skip the frequent n-gram lookup.
LOW_BITS_MASK = 2**24 - 1
# Use dense multiplication for columns whose pairs fill at least 1/N of the product's cells.
DENSE_COLUMN_THRESHOLD = 256
# Number of matrix entries, or pairs of entries, processed in each multiplication step.
ENTRIES_PER_STEP = 2**21


def jaccard_classes(
    documents: DataFrame,
    ngram_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    texts_per_tile: int = TEXTS_PER_TILE,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct
    n-grams, or its whole word sequence if it has fewer than ``ngram_words`` words. Two rows are
    linked if their Jaccard similarity is at least ``threshold``, treated as an exact decimal.
    ``component_id`` is the smallest id in the connected component; ``n_links`` counts direct links.
    Counting is quadratic in the size of a near-duplicate cluster. With ``count_links=False``, that
    column is omitted and the same components are found without comparing most pairs in a cluster.

    Null or blank texts have empty sets and are never linked. Duplicate rows link to each other.
    Rows with null ids link normally but never supply a ``component_id``, so it is null for such a
    row on its own. Texts may be of any length, and empty input gives an empty result. Texts are
    identified by 128 bits of hashes, and n-grams are compared by 64-bit hash.
    """
    rule = _JaccardThreshold.of(ngram_words, threshold)
    with Scratch(documents.sparkSession, "jaccard") as scratch:
        texts = _select_hashed_texts(
            documents, column(id_col).cast("long"), text_or_empty(text_col)
        )
        result = _cluster_texts(
            texts, rule, scratch, texts_per_tile, count_links
        ).select(
            col("id").alias("doc_id"),
            col("size").alias("n_shingles"),
            "component_id",
            *(["n_links"] if count_links else []),
        )
        return materialize(result, "jaccard-classes")


def drop_near_duplicates(
    documents: DataFrame,
    ngram_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_classes` cluster, with all columns.

    Texts with no words are never linked, so all are kept. Ids may be duplicated or null: only one
    row is kept when several share an id within a cluster, and null ids sort last.
    """
    rule = _JaccardThreshold.of(ngram_words, threshold)
    text = text_or_empty(text_col)
    # Ties on id are broken by text, so the row key hashes both.
    row_key = struct(
        copies.name_of(column(id_col), text).alias("id"),
        copies.secondary_hash(text).alias("check"),
    )
    with Scratch(documents.sparkSession, "jaccard") as scratch:
        clusters = _cluster_texts(
            _select_hashed_texts(documents, row_key["id"], text), rule, scratch
        )
        linked = clusters.select(struct("id", "check").alias("key"), "root").dropna(
            subset="root"
        )
        linked = materialize(linked.distinct(), "linked-documents")
    packed_rows = pack_columns(documents, key=row_key, id=column(id_col))
    labeled = lookup_join_wide(packed_rows, linked, "key", rows_per_task=TEXTS_PER_TASK)
    sort_key = struct(col("id").isNull(), "id", "key")
    is_singleton = col("root").isNull()
    deduped = (
        labeled.filter(~is_singleton)
        .groupBy("root")
        .agg(min_by("row", sort_key).alias("row"))
    )
    return (
        labeled.filter(is_singleton)
        .select("row")
        .union(deduped.select("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _JaccardThreshold:
    """A Jaccard threshold and the prefix-filter bounds it implies for a given set size."""

    ngram_words: int
    numerator: int
    denominator: int

    @classmethod
    def of(cls, ngram_words: int, threshold: float) -> Self:
        if not 0 < threshold <= 1 or ngram_words < 1:
            raise ValueError(
                "A threshold must be above 0 and at most 1; an n-gram needs a word"
            )
        return cls(ngram_words, *Fraction(str(threshold)).as_integer_ratio())

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return -(-size * self.numerator // self.denominator)

    def spare(self, size: int) -> int:
        return self.least_overlap(size) // SPARE_PART + 1

    def prefix(self, size: int) -> int:
        return min(size, size - self.least_overlap(size) + self.spare(size))

    def needed(self, size: int) -> int:
        """Return the minimum number of prefix n-grams shared with any matching set's prefix."""
        return self.spare(self.least_overlap(size))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct n-gram hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        width = self.ngram_words
        word_hashes = map(
            xxhash.xxh3_64_intdigest, words.distinct.cast("binary").to_pylist()
        )
        # Zero padding stops n-grams from spanning texts and completes a short text's only n-gram.
        starts = words.offsets[:-1] + width * np.arange(len(texts))
        lengths = np.diff(words.offsets)
        padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
        padded[concat_ranges(starts, lengths)] = np.fromiter(word_hashes, np.uint64)[
            words.codes
        ]
        ngrams = padded[:-width]
        for shift in range(1, width):
            ngrams = mix64(ngrams) + padded[shift : shift - width]
        ngrams = mix64(ngrams).view(np.int64)
        ngram_counts = np.maximum(lengths - width + 1, lengths > 0)
        return [
            _unique_values(ngrams[start : start + count])
            for start, count in zip(starts.tolist(), ngram_counts.tolist(), strict=True)
        ]

    def links(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Return a mask of matching pairs, excluding those already reported by an earlier block."""
        sets = from_list_array(left["ngrams"]), from_list_array(right["ngrams"])
        intersection = overlap_counts(*sets)
        union = np.add.outer(np.diff(sets[0][0]), np.diff(sets[1][0])) - intersection
        earlier_overlap = overlap_counts(
            from_list_array(left["earlier"]), from_list_array(right["earlier"])
        )
        return (intersection * self.denominator >= union * self.numerator) & (
            earlier_overlap == 0
        )


def overlap_counts(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
):
    """Compute ``A @ B.T`` for two incidence matrices, each given as row offsets and column keys.

    Each column adds one to every pair of rows containing it. Sparse columns are expanded into those
    pairs; dense columns are cheaper to multiply as dense panels.
    """
    shape = len(left[0]) - 1, len(right[0]) - 1
    counts = np.zeros(shape, np.int64)
    if not len(left[1]) or not len(right[1]):
        return counts
    a = _group_by_column(*left)
    b = _group_by_column(*right)
    positions = np.minimum(np.searchsorted(b.keys, a.keys), len(b.keys) - 1)
    a_cols = np.flatnonzero(b.keys[positions] == a.keys)
    b_cols = positions[a_cols]
    pair_counts = a.lengths[a_cols] * b.lengths[b_cols]
    is_dense = pair_counts * DENSE_COLUMN_THRESHOLD >= counts.size

    dense = np.flatnonzero(is_dense)
    panel_width = max(1, ENTRIES_PER_STEP // max(shape))
    for start in range(0, len(dense), panel_width):
        chunk = dense[start : start + panel_width]
        counts += (
            a.panel(a_cols[chunk], shape[0]) @ b.panel(b_cols[chunk], shape[1]).T
        ).astype(np.int64)

    sparse = np.flatnonzero(~is_dense)
    for start, stop in pairwise(
        run_boundaries(np.cumsum(pair_counts[sparse]) // ENTRIES_PER_STEP)
    ):
        a_chunk = a_cols[sparse[start:stop]]
        b_chunk = b_cols[sparse[start:stop]]
        b_repeated = np.repeat(b_chunk, a.lengths[a_chunk])
        cells = np.repeat(a.rows_of(a_chunk), b.lengths[b_repeated]) * shape[
            1
        ] + b.rows_of(b_repeated)
        counts += np.bincount(cells, minlength=counts.size).reshape(shape)
    return counts


@dataclass(frozen=True)
class _ColumnarMatrix:
    """An incidence matrix in compressed sparse column layout."""

    keys: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.starts[columns], self.lengths[columns])]

    def panel(self, columns: np.ndarray, num_rows: int) -> np.ndarray:
        panel = np.zeros((num_rows, len(columns)), np.float32)
        panel[
            self.rows_of(columns),
            np.repeat(np.arange(len(columns)), self.lengths[columns]),
        ] = 1
        return panel


def _group_by_column(offsets: np.ndarray, keys: np.ndarray) -> _ColumnarMatrix:
    order = np.argsort(keys)
    bounds = run_boundaries(keys[order])
    return _ColumnarMatrix(
        keys[order[bounds[:-1]]],
        bounds[:-1],
        np.diff(bounds),
        parent_indices(offsets)[order],
    )


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _select_hashed_texts(
    documents: DataFrame, row_id: Column, text: Column
) -> DataFrame:
    hashes = copies.name_of(text).alias("node"), copies.secondary_hash(text).alias(
        "check"
    )
    return documents.select(row_id.alias("id"), *hashes, text.alias("text"))


def _cluster_texts(
    texts: DataFrame,
    rule: _JaccardThreshold,
    scratch: Scratch,
    texts_per_tile: int = TEXTS_PER_TILE,
    count_links: bool = False,
) -> DataFrame:
    """Return each text's ``id``, ``check`` and ``size``, plus the :func:`tiles.classes` columns."""
    rows = scratch.store(_compute_set_sizes(texts, rule), "sizes")
    distinct_nodes = copies.DistinctNodes(rows, scratch, "size", "needed")
    texts = distinct_nodes.rename(texts).drop("check")
    rows = distinct_nodes.rename(rows)
    nodes = distinct_nodes.table.filter(col("size") > 0)
    total_ngrams = nodes.agg(F.sum("size")).first()[0] or 0
    buckets = rule.prefix(total_ngrams) // POSTINGS_PER_BUCKET + 1

    shared_counts = _count_shared_columns(
        texts, rule, _find_frequent_ngrams(rows, scratch), buckets
    )
    members = scratch.store(_assign_block_members(shared_counts, nodes), "members")
    tile_fraction = greatest(lit(1 / texts_per_tile), col("size") / NGRAMS_PER_TILE)
    tile_fraction = least(tile_fraction, lit(1.0))
    members = tiles.with_tile_counts(members, tile_fraction)
    add_shingles = partial(_with_shingle_sets, texts, rule, scratch)
    if count_links:
        edges = tiles.link_tiles(add_shingles(members), rule.links)
    else:
        edges = tiles.connect_tiles(
            members, tile_fraction, add_shingles, rule.links, scratch
        )
    return tiles.classes(
        rows.select("id", "node", "check", "size"), nodes, edges, scratch
    )


def _compute_set_sizes(texts: DataFrame, rule: _JaccardThreshold) -> DataFrame:
    """Compute each row's shingle set size, along with partial counts of repeated n-grams.

    An n-gram found in more than two distinct texts of a batch slice is listed on one of those rows.
    """

    def compute_stats(text: pa.Array, node: pa.Array) -> tuple:
        sets, nodes = rule.sets(text), node.to_numpy()
        sizes = np.array([len(ngrams) for ngrams in sets])
        first_rows = np.unique(nodes, return_index=True)[1]
        matrix = _group_by_column(
            lengths_to_offsets(sizes[first_rows]),
            np.concatenate([sets[i] for i in first_rows]),
        )
        repeated = np.flatnonzero(matrix.lengths > 2)
        owner_rows = first_rows[
            np.minimum.reduceat(matrix.rows, matrix.starts)[repeated]
        ]
        repeated = repeated[np.argsort(owner_rows)]
        offsets = lengths_to_offsets(np.bincount(owner_rows, minlength=len(sets)))
        list_arrays = (
            to_list_array(offsets, values[repeated])
            for values in (matrix.keys, matrix.lengths)
        )
        return sizes, rule.needed(sizes), *list_arrays

    schema = "size long, needed long, ngram array<long>, texts array<long>"
    return map_rows(
        texts, ["text", "node"], lambda: compute_stats, schema, ["id", "node", "check"]
    )


class _FrequentNgrams(NamedTuple):
    """Sorted hashes of the most frequent n-grams, with their counts and block keys."""

    ngrams: np.ndarray
    counts: np.ndarray
    blocks: np.ndarray


def _find_frequent_ngrams(rows: DataFrame, scratch: Scratch) -> _FrequentNgrams:
    counts = (
        rows.select("node", inline(arrays_zip("ngram", "texts")))
        .groupBy("ngram")
        .agg(F.sum("texts").alias("texts"), F.min("node").alias("block"))
    )
    frequent = collect_most_frequent(
        scratch.store(counts, "repeated"), "texts", MAX_FREQUENT_NGRAMS
    )
    return _FrequentNgrams(
        *(values.to_numpy() for values in frequent.sort_by("ngram").columns)
    )


def _count_shared_columns(
    texts: DataFrame, rule: _JaccardThreshold, frequent: _FrequentNgrams, buckets: int
) -> DataFrame:
    """Count the shared prefix n-grams (``columns``) that map each ``node`` to each ``block``.

    Frequent n-grams already have a block, so they are never grouped into one task, avoiding skew.
    The rest are shuffled in packed buckets. Duplicate texts may be overcounted, which is harmless.
    """
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(frequent)

    def emit_postings(batches: Batches) -> Iterator[tuple]:
        frequent_ngrams, counts, blocks = frequent_broadcast.value
        maybe_frequent = np.zeros(LOW_BITS_MASK + 1, bool)
        maybe_frequent[frequent_ngrams & LOW_BITS_MASK] = True
        for batch in slice_batches(batches, "text"):
            nodes, first_rows = np.unique(batch["node"].to_numpy(), return_index=True)
            sets = rule.sets(batch["text"].take(first_rows))
            offsets, ngrams = lengths_to_offsets(
                [len(s) for s in sets]
            ), np.concatenate(sets)
            hits = np.flatnonzero(maybe_frequent[ngrams & LOW_BITS_MASK])
            lookup_idx = np.minimum(
                np.searchsorted(frequent_ngrams, ngrams[hits]), len(frequent_ngrams) - 1
            )
            hits, lookup_idx = (
                values[frequent_ngrams[lookup_idx] == ngrams[hits]]
                for values in (hits, lookup_idx)
            )
            rare_idx, frequent_idx = _compute_prefixes(
                offsets, hits, counts[lookup_idx], rule
            )
            ngram_nodes = nodes[parent_indices(offsets)]

            # Negative buckets hold block keys instead of n-grams, so any task can count them.
            block_buckets = np.full(len(frequent_idx), -1 - (nodes[0] & LOW_BITS_MASK))
            bucket_ids = np.concatenate([ngrams[rare_idx] % buckets, block_buckets])
            keys = np.concatenate([ngrams[rare_idx], blocks[lookup_idx[frequent_idx]]])
            order = np.argsort(bucket_ids, kind="stable")
            bounds = run_boundaries(bucket_ids[order])
            posting_nodes = ngram_nodes[np.concatenate([rare_idx, hits[frequent_idx]])]
            yield (
                bucket_ids[order[bounds[:-1]]],
                to_list_array(bounds, keys[order]),
                to_list_array(bounds, posting_nodes[order]),
            )

    def count_by_block(groups: Iterable[pa.Table]) -> Iterator[tuple]:
        for group in groups:
            keys, nodes = (
                from_list_array(group["keys"])[1],
                from_list_array(group["nodes"])[1],
            )
            if group["bucket"][0].as_py() >= 0:
                order = np.argsort(keys)
                bounds, nodes = run_boundaries(keys[order]), nodes[order]
                min_nodes, max_nodes = (
                    ufunc.reduceat(nodes, bounds[:-1])
                    for ufunc in (np.minimum, np.maximum)
                )
                is_shared = np.repeat(min_nodes < max_nodes, np.diff(bounds))
                keys, nodes = (
                    np.repeat(min_nodes, np.diff(bounds))[is_shared],
                    nodes[is_shared],
                )
            pairs = pa.table({"node": nodes, "block": keys})
            grouped = pairs.group_by(["node", "block"], use_threads=False)
            columns = grouped.aggregate([([], "count_all")]).columns
            yield [values.combine_chunks() for values in columns]

    postings_schema = "bucket long, keys array<long>, nodes array<long>"
    postings = map_batches(texts.drop("id"), emit_postings, postings_schema)
    return map_groups(
        postings, "bucket", count_by_block, "node long, block long, columns long"
    )


def _compute_prefixes(
    offsets: np.ndarray, hits: np.ndarray, counts: np.ndarray, rule: _JaccardThreshold
):
    """Select each set's prefix, ordering the frequent n-grams (at ``hits``) last, by count.

    Returns the rare n-grams as indices into the flattened sets, and the frequent ones as indices
    into ``hits``.
    """
    prefix_lengths = np.array([rule.prefix(size) for size in np.diff(offsets).tolist()])
    hit_offsets = np.searchsorted(hits, offsets)
    rare_offsets = offsets - hit_offsets
    rare_lengths = np.minimum(prefix_lengths, np.diff(rare_offsets))
    rare_idx = np.delete(np.arange(offsets[-1]), hits)[
        concat_ranges(rare_offsets[:-1], rare_lengths)
    ]
    count_order = np.lexsort((counts, parent_indices(hit_offsets)))
    return (
        rare_idx,
        count_order[concat_ranges(hit_offsets[:-1], prefix_lengths - rare_lengths)],
    )


def _assign_block_members(shared_counts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign nodes to blocks, pruning the blocks where a node has the fewest shared columns.

    Linked nodes share at least ``needed`` columns, so they still have a block in common if each
    drops fewer than half that many.
    """
    node_window = Window.partitionBy("node")
    cumulative_window = node_window.orderBy("columns", desc("block")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        shared_counts.groupBy("node", "block")
        .agg(F.sum("columns").alias("columns"))
        .join(nodes, "node")
        .withColumns(
            {
                "total": F.sum("columns").over(node_window),
                "lighter": F.sum("columns").over(cumulative_window),
            }
        )
        .filter((col("total") >= col("needed")) & (2 * col("lighter") >= col("needed")))
        .select("node", "block", "size", "copies", "first_id")
    )


def _with_shingle_sets(
    texts: DataFrame, rule: _JaccardThreshold, scratch: Scratch, members: DataFrame
) -> DataFrame:
    """Add full shingle sets to block members. The sets are cheaper to recompute than to store."""

    def compute_ngrams(text: pa.Array) -> list:
        sets = rule.sets(text)
        return [
            to_list_array(
                lengths_to_offsets([len(s) for s in sets]), np.concatenate(sets)
            )
        ]

    node_cols = "node", "copies", "first_id"
    block_struct = struct(*members.drop(*node_cols, "size").columns)
    candidates = members.groupBy(*node_cols).agg(
        collect_list(block_struct).alias("blocks")
    )
    candidates = scratch.store(candidates, "candidates")
    candidate_texts = _select_candidate_texts(texts, candidates).join(
        candidates.drop("first_id"), "node"
    )
    shingled = map_rows(
        candidate_texts,
        [col("text")],
        lambda: compute_ngrams,
        "ngrams array<long>",
        ["node", "copies", "blocks"],
    )
    earlier_blocks = F.filter("blocks.block", lambda other: other < col("block"))
    return (
        shingled.select("*", inline("blocks"))
        .withColumn("earlier", earlier_blocks)
        .drop("blocks")
    )


def _select_candidate_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row of ``texts`` per candidate. Other rows are dropped before the shuffle, by a
    broadcast join if the candidate keys fit, or else by a Bloom filter if it is selective.
    """
    candidate_keys = candidates.select("node", "first_id")
    if fits_broadcast(candidate_keys):
        candidate_keys = broadcast(candidate_keys)
    elif (
        bloom_filter := KeyBloomFilter(candidate_keys, xxhash64("node", "first_id"))
    ).is_selective:
        texts, _ = bloom_filter.split(texts, xxhash64("node", "id"))
    # The id is part of the join key, so duplicates of a text are not all sent to one task.
    first_rows = texts.join(candidate_keys, "node").filter(
        col("id").eqNullSafe(col("first_id"))
    )
    return first_rows.dropDuplicates(["node"])
