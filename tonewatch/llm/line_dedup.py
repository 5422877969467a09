"""Remove boilerplate lines shared by many documents, such as menus, footers and disclaimers.

Lines are counted by hash. Repeated lines are indexed in a sharded minimal perfect hash, which is
broadcast and probed map-side. If the index is too large to broadcast, the documents are instead
materialized and joined with the per-shard lookup results, which shuffles their texts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from tonewatch.llm import perfect_hash
from tonewatch.llm.batches import (
    Batches,
    passthrough_columns,
    column,
    from_list_array,
    map_batches,
    map_groups,
    map_rows,
    lengths_to_offsets,
    parent_indices,
    run_boundaries,
    slice_batches,
    text_or_empty,
    to_list_array,
)
from tonewatch.llm.bounded import broadcast_if_small
from tonewatch.llm.perfect_hash import CountTable
from tonewatch.storage import Scratch, materialize

LINES_PER_SHARD = 250_000
# Broadcast the index if it has at most this many lines (under 17 bytes each).
MAX_BROADCAST_LINES = 4_000_000
# Otherwise each shard gets SHARD_COPIES replicas, plus one per PROBES_PER_TASK uses of its lines.
SHARD_COPIES, PROBES_PER_TASK = 16, 1_000_000
OUTPUT_SCHEMA = "text string, n_lines long, n_dropped long"


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove lines that are repeated across documents.

    Returns the ``keep`` columns, ``text``, ``n_lines`` and ``n_dropped``, one row per input row.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lowercased. If a key has at least ``min_length`` characters and appears in at
    least ``min_documents`` rows, every occurrence is removed; ``text`` contains the remaining
    lines, unchanged.

    A null or empty text counts as one empty line and yields an empty string, as does a text whose
    lines are all removed. Duplicate rows count as separate documents, but a line repeated within a
    text counts once. Texts and lines have no length limit. Empty input returns an empty result.
    """
    index = LineIndex.build(documents, min_documents, min_length, text_col)
    return index.drop_from(documents, text_col, keep)


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of repeated lines, materialized as one row of arrays per shard."""

    table: DataFrame
    shards: int
    lines: int
    min_length: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        min_documents: int = 10,
        min_length: int = 1,
        text_col: str = "text",
        lines_per_shard: int = LINES_PER_SHARD,
    ) -> Self:
        def count_documents_per_line(batches: Batches) -> Iterator[tuple]:
            for batch in slice_batches(batches, "text"):
                lines = _split_lines(batch["text"], min_length)
                keys = {"hash": lines.hashes, "fingerprint": lines.fingerprints}
                occurrences = pa.table(
                    keys | {"row": parent_indices(lines.offsets)[lines.counted]}
                )
                counts = occurrences.group_by(list(keys), use_threads=False).aggregate(
                    [("row", "count_distinct")]
                )
                key_arrays = (counts[name].to_numpy().view(np.int64) for name in keys)
                yield *key_arrays, counts["row_count_distinct"].to_numpy()

        def build_shards(groups: Iterable[pa.Table]) -> Iterator[list]:
            for group in groups:
                doc_counts = group["documents"].to_numpy()
                table = CountTable.build(*_keys(group), doc_counts)
                yield [
                    [value]
                    for value in (
                        group["shard"][0].as_py(),
                        doc_counts.sum(),
                        *table.parts,
                    )
                ]

        texts_df = documents.select(text_or_empty(text_col).alias("text"))
        counts_df = (
            map_batches(
                texts_df,
                count_documents_per_line,
                "hash long, fingerprint long, documents long",
            )
            .groupBy("hash", "fingerprint")
            .agg(F.sum("documents").alias("documents"))
        )
        with Scratch(documents.sparkSession, "line-counts") as scratch:
            repeated_df = scratch.store(
                counts_df.filter(col("documents") >= min_documents), "repeated"
            )
            num_lines = repeated_df.count()
            num_shards = num_lines // lines_per_shard + 1
            sharded_df = repeated_df.withColumn("shard", pmod("hash", lit(num_shards)))
            schema = f"shard long, uses long, {perfect_hash.SCHEMA}"
            index_df = map_groups(sharded_df, "shard", build_shards, schema)
            return cls(
                materialize(index_df, "line-index"), num_shards, num_lines, min_length
            )

    def drop_from(
        self,
        documents: DataFrame,
        text_col: str = "text",
        keep: Sequence[str] = ("doc_id",),
        max_broadcast_lines: int = MAX_BROADCAST_LINES,
    ) -> DataFrame:
        """Remove the indexed lines from any documents, as described in :func:`drop_repeated_lines`.

        A small index is broadcast. For a large one, the line hashes are shuffled to the matching
        shards. Both strategies return the same rows.
        """
        if self.lines <= max_broadcast_lines:
            return self._probe_in_place(documents, text_col, keep)
        return self._probe_at_shards(documents, text_col, keep)

    def shard_copies(self) -> DataFrame:
        """Return ``table`` with each shard's replication factor in ``copies``. It grows with usage
        to avoid skew, spreading the probes for a very common line across more tasks."""
        num_replicas = SHARD_COPIES + floor(col("uses") / PROBES_PER_TASK)
        return self.table.withColumn("copies", num_replicas)

    def _probe_in_place(
        self, documents: DataFrame, text_col: str, keep: Sequence[str]
    ) -> DataFrame:
        num_shards = self.shards
        min_length = self.min_length
        serialized_shards = {
            shard: tuple(map(bytes, parts)) for shard, _, *parts in self.table.collect()
        }
        broadcast_shards = documents.sparkSession.sparkContext.broadcast(
            serialized_shards
        )

        def make_cleaner():
            tables = {
                shard: CountTable(*parts)
                for shard, parts in broadcast_shards.value.items()
            }

            def clean_texts(texts: pa.Array) -> tuple:
                lines = _split_lines(texts, min_length)
                shard_ids = lines.hashes.view(np.int64) % num_shards
                drop_mask = np.zeros(lines.offsets[-1], bool)
                for shard, table in tables.items():
                    in_shard = shard_ids == shard
                    counts = table.counts(
                        lines.hashes[in_shard], lines.fingerprints[in_shard]
                    )
                    drop_mask[lines.counted[in_shard]] = counts > 0
                return _remove_lines(lines.text, drop_mask)

            return clean_texts

        return map_rows(
            documents, [text_or_empty(text_col)], make_cleaner, OUTPUT_SCHEMA, keep
        )

    def _probe_at_shards(
        self, documents: DataFrame, text_col: str, keep: Sequence[str]
    ) -> DataFrame:
        min_length = self.min_length
        index_cols = self.table.drop("shard", "uses").columns

        def generate_probes(batches: Batches) -> Iterator[tuple]:
            for batch in slice_batches(batches, "text"):
                lines = _split_lines(batch["text"], min_length)
                row_indices = parent_indices(lines.offsets)[lines.counted]
                key_arrays = lines.hashes.view(np.int64), lines.fingerprints.view(
                    np.int64
                )
                yield batch["row"].take(row_indices), lines.counted - lines.offsets[
                    row_indices
                ], *key_arrays

        def match_probes(batches: Batches) -> Iterator[tuple]:
            """Yield the probes found in the index. Input must be sorted by shard, index row first."""
            table, current_shard = None, None
            for batch in batches:
                is_index_row = batch["bits"].is_valid().to_numpy(zero_copy_only=False)
                for start, stop in pairwise(
                    run_boundaries(batch["shard"].to_numpy() * 2 + is_index_row)
                ):
                    run = batch.slice(start, stop - start)
                    if is_index_row[start]:
                        table = CountTable(
                            *(run[name][0].as_py() for name in index_cols)
                        )
                        current_shard = run["shard"][0]
                    elif run["shard"][0] == current_shard:
                        hits = run.filter(table.counts(*_keys(run)) > 0)
                        yield hits["row"], hits["line"]

        def clean_texts(texts: pa.Array, hits: pa.Array) -> tuple:
            lines, (offsets, line_numbers) = pc.split_pattern(
                texts, "\n"
            ), from_list_array(hits)
            drop_mask = np.zeros(len(lines.values), bool)
            drop_mask[
                lines.offsets.to_numpy()[parent_indices(offsets)] + line_numbers
            ] = True
            return _remove_lines(lines, drop_mask)

        keep_cols = passthrough_columns(keep, ("text", "n_lines", "n_dropped"))
        keep_aliases = [f"kept_{i}" for i in range(len(keep_cols))]
        # Row IDs are nondeterministic, so materialize them before both join branches read them.
        numbered_df = materialize(
            documents.select(
                monotonically_increasing_id().alias("row"),
                text_or_empty(text_col).alias("text"),
                *(
                    column(name).alias(alias)
                    for name, alias in zip(keep_cols, keep_aliases, strict=True)
                ),
            ),
            "numbered-documents",
        )
        shards_df = self.shard_copies()
        probe_schema = "row long, line long, hash long, fingerprint long"
        probes_df = (
            map_batches(
                numbered_df.select("row", "text"), generate_probes, probe_schema
            )
            .withColumn("shard", pmod("hash", lit(self.shards)))
            .join(broadcast_if_small(shards_df.select("shard", "copies")), "shard")
            .withColumn("copy", pmod(xxhash64("row"), "copies"))
        )
        replicas_df = shards_df.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        copartitioned_df = (
            replicas_df.unionByName(probes_df, allowMissingColumns=True)
            .drop("uses", "copies")
            .repartition("shard", "copy")
            .sortWithinPartitions("shard", col("bits").isNull())
        )
        hits_df = (
            map_batches(copartitioned_df, match_probes, "row long, line long")
            .groupBy("row")
            .agg(collect_list("line").alias("hits"))
        )
        input_cols = [col("text"), col("hits")]
        cleaned_df = map_rows(
            numbered_df.join(hits_df, "row", "left"),
            input_cols,
            lambda: clean_texts,
            OUTPUT_SCHEMA,
            keep_aliases,
        )
        return cleaned_df.toDF(*keep_cols, *cleaned_df.columns[len(keep_cols) :])


class _Lines(NamedTuple):
    """A batch of texts split into lines, with key hashes for the line indices in ``counted``."""

    text: pa.ListArray
    offsets: np.ndarray
    counted: np.ndarray
    hashes: np.ndarray
    fingerprints: np.ndarray


def _split_lines(texts: pa.Array, min_length: int) -> _Lines:
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.take(eligible_indices).cast("binary").to_pylist(),
        )
    )
    key_arrays = np.frombuffer(digests, np.uint64).reshape(-1, 2).T.copy()
    return _Lines(lines, lines.offsets.to_numpy(), eligible_indices, *key_arrays)


def _keys(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [rows[name].to_numpy().view(np.uint64) for name in ("hash", "fingerprint")]


def _remove_lines(lines: pa.ListArray, drop_mask: np.ndarray) -> tuple:
    offsets = lines.offsets.to_numpy()
    retained_offsets = lengths_to_offsets(~drop_mask)[offsets]
    retained_lines = to_list_array(
        retained_offsets, lines.values.filter(~drop_mask).cast(pa.string())
    )
    return (
        pc.binary_join(retained_lines, "\n"),
        np.diff(offsets),
        np.diff(offsets) - np.diff(retained_offsets),
    )
