"""Index WARC archives by URL key and capture time using an external merge sort.

Each archive produces one locally sorted run. Sampled splitters partition the key space into ranges
of bounded size, every run is split at those boundaries, and one task per range merges its segments
with a loser tree. Splitters can fall within the history of a single URL, so frequently captured
URLs do not cause skew.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size, xxhash64
from pyspark.sql.types import StructType

from tonewatch.llm import loser_tree
from tonewatch.llm.batches import (
    Batches,
    map_batches,
    map_groups,
    lengths_to_offsets,
    run_boundaries,
    to_list_array,
)
from tonewatch.llm.warc import (
    CAPTURE_SCHEMA,
    read_archive_files,
    iter_archives,
    iter_captures,
)
from tonewatch.storage import Scratch, materialize

CAPTURES_PER_RANGE = 10_000
MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 10


def build_capture_histories(
    spark: SparkSession, path: str, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Return one row per response or revisit in the archives under ``path``, without payloads.

    ``position`` is the 0-based index when ordered by ``url_key``, ``captured_at`` and ``page_id``
    (null ids first). ``capture_number`` is the 1-based index within each URL key. Remaining ties
    are broken by ``archive`` and ``offset``, which together with ``length`` locate the record.
    A folder without records gives an empty result, and a corrupt archive raises an error.
    """
    with Scratch(spark, "capture-index") as scratch:
        runs = scratch.store(
            _build_sorted_runs(read_archive_files(spark, path)), "runs"
        )
        splitters = _choose_splitters(runs, captures_per_range)
        segments = scratch.store(_partition_runs(runs, splitters), "pieces")
        totals = (
            segments.groupBy("range")
            .agg(F.sum(size("keys")), F.sum("continued"))
            .collect()
        )
        starts_bc = spark.sparkContext.broadcast(
            _compute_range_starts(sorted(totals), splitters)
        )

        def merge_ranges(groups: Iterable[pa.Table]) -> Iterator[list]:
            for group in groups:
                yield _merge_runs(group, *starts_bc.value[group["range"][0].as_py()])

        merged = map_groups(
            segments,
            "range",
            merge_ranges,
            f"position long, capture_number long, {CAPTURE_SCHEMA}",
        )
        return materialize(merged, "capture-histories")


def _sort_key(capture: tuple) -> str:
    """Build a capture's ASCII sort key. The space delimiter sorts before any URL key character."""
    url_key, captured_at, page_id, *_, archive, offset, _ = capture
    sortable_id = 0 if page_id is None else page_id + 2**63 + 1
    return f"{url_key} {captured_at} {sortable_id:017x} {archive} {offset:012x}"


def _url_key(sort_key: str) -> str:
    return sort_key.partition(" ")[0]


def _build_sorted_runs(files: DataFrame) -> DataFrame:
    field_names = StructType.fromDDL(CAPTURE_SCHEMA).names

    def sort_captures(batches: Batches) -> Iterator[list]:
        for name, content in iter_archives(batches):
            keyed = (
                (_sort_key(capture), capture)
                for capture, _ in iter_captures(name, content)
            )
            run = sorted(keyed, key=lambda entry: entry[0])
            yield (
                [[key for key, _ in run]],
                [[dict(zip(field_names, capture, strict=True)) for _, capture in run]],
            )

    return map_batches(
        files,
        sort_captures,
        f"keys array<string>, captures array<struct<{CAPTURE_SCHEMA}>>",
    )


def _choose_splitters(runs: DataFrame, captures_per_range: int) -> list[str]:
    """Choose range boundaries, sampling at most about ``MAX_RANGES * SAMPLES_PER_RANGE`` keys."""
    total = runs.agg(F.sum(size("keys"))).first()[0] or 0
    num_ranges = min(total // captures_per_range + 1, MAX_RANGES)
    sample_modulus = max(1, total // (num_ranges * SAMPLES_PER_RANGE))
    keys = runs.select(explode("keys").alias("key"))
    sample = sorted(
        row.key for row in keys.filter(xxhash64("key") % sample_modulus == 0).collect()
    )
    return sorted(
        {sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample}
    )


def _partition_runs(runs: DataFrame, splitters: list[str]) -> DataFrame:
    """Split runs by range. ``continued`` counts captures of the URL that starts the next range."""
    splitters_bc = runs.sparkSession.sparkContext.broadcast(splitters)

    def split_runs(batches: Batches) -> Iterator[tuple]:
        upper_bounds = splitters_bc.value
        for batch in batches:
            for keys, captures in zip(*batch.columns, strict=True):
                sort_keys = keys.as_py()
                range_ids = np.array(
                    [bisect_right(upper_bounds, key) for key in sort_keys], np.int64
                )
                bounds = run_boundaries(range_ids)
                continued = [
                    (
                        stop
                        - bisect_left(
                            sort_keys,
                            _url_key(upper_bounds[range_ids[start]]),
                            start,
                            stop,
                        )
                        if range_ids[start] < len(upper_bounds)
                        else 0
                    )
                    for start, stop in pairwise(bounds.tolist())
                ]
                yield (
                    range_ids[bounds[:-1]],
                    continued,
                    to_list_array(bounds, keys.values),
                    to_list_array(bounds, captures.values),
                )

    return map_batches(
        runs,
        split_runs,
        f"range long, continued long, keys array<string>, captures array<struct<{CAPTURE_SCHEMA}>>",
    )


def _compute_range_starts(
    totals: list[tuple], splitters: list[str]
) -> dict[int, tuple[int, str, int]]:
    """Map each range to its first position, starting URL key and that key's prior capture count."""
    starts, position, prior_counts = {}, 0, Counter()
    for range_id, num_captures, continued in totals:
        url_key = _url_key(splitters[range_id - 1]) if range_id else ""
        starts[range_id] = position, url_key, prior_counts[url_key]
        position += num_captures
        if continued:
            prior_counts[_url_key(splitters[range_id])] += continued
    return starts


def _merge_runs(
    segments: pa.Table, first_position: int, first_url_key: str, prior_count: int
) -> list:
    runs = segments["keys"].to_pylist()
    cursors = lengths_to_offsets([len(run) for run in runs]).tolist()
    order = []
    for run in loser_tree.merge(runs):
        order.append(cursors[run])
        cursors[run] += 1
    captures = segments["captures"].chunk(0).flatten().take(order)

    url_keys = captures.field("url_key").to_numpy(zero_copy_only=False)
    bounds = run_boundaries(url_keys)
    indices = np.arange(len(order))
    capture_numbers = indices - np.repeat(bounds[:-1], np.diff(bounds)) + 1
    capture_numbers[url_keys == first_url_key] += prior_count
    return [first_position + indices, capture_numbers, *captures.flatten()]
