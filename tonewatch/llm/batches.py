"""Run NumPy and Arrow code over Spark partitions in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tonewatch.worker_memory import with_memory_release

# Text processing needs tens of bytes of memory per input byte, so tasks use slices of this size.
SLICE_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def pack_columns(df: DataFrame, *exclude: str, **extra_columns: Column) -> DataFrame:
    """Nest all but ``exclude`` in a ``row`` struct to avoid name collisions; add extra columns."""
    row = struct(*map(column, passthrough_columns(df.columns, exclude))).alias("row")
    return df.select(row, *(value.alias(name) for name, value in extra_columns.items()))


def passthrough_columns(keep: Sequence[str], added: Sequence[str]) -> list[str]:
    """Return the columns in ``keep`` that are not replaced by an added column, ignoring case."""
    return [name for name in keep if name.lower() not in {new.lower() for new in added}]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``SLICE_BYTES``, unless the session sets a limit.

    By default a batch of long texts takes tens of megabytes, both off-heap in the JVM and in the
    Python worker, and allocators retain those buffers. Spark reads the limit at execution time, so
    the setting is not restored. A row that exceeds the limit is still sent whole.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES))


def map_batches(
    df: DataFrame,
    task: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a task that yields columns as Arrow arrays, NumPy arrays or lists."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(with_memory_release(run), spark_schema)


def map_rows(
    df: DataFrame,
    inputs: Sequence[Column | str],
    make_transform: Callable[[], Callable[..., Sequence]],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns, followed by the ``schema`` columns computed from ``inputs``.

    ``make_transform`` is called once per task. The function it returns is called with the inputs of
    each slice, and slices are sized by the first input. An input given by name is serialized only
    once if it is also in ``keep``. A new column replaces a ``keep`` column of the same name.
    """
    added = StructType.fromDDL(schema)
    passthrough = passthrough_columns(keep, added.names)
    projection = [column(name) for name in passthrough]
    input_indices = []
    for value in inputs:
        if isinstance(value, str) and value in passthrough:
            input_indices.append(passthrough.index(value))
        else:
            input_indices.append(len(projection))
            projection.append(column(value) if isinstance(value, str) else value)
    source = df.select(
        *(value.alias(f"sent_{i}") for i, value in enumerate(projection))
    )
    fields = [*source.schema.fields[: len(passthrough)], *added]
    output_schema = StructType(
        [StructField(f"out_{i}", f.dataType) for i, f in enumerate(fields)]
    )

    def task(batches: Batches) -> Iterator[list]:
        transform = make_transform()
        for batch in slice_batches(batches, f"sent_{input_indices[0]}"):
            yield [
                *batch.columns[: len(passthrough)],
                *transform(*map(batch.column, input_indices)),
            ]

    return map_batches(source, task, output_schema).toDF(*passthrough, *added.names)


def slice_batches(
    batches: Batches, name: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``size`` bytes or elements of column ``name``, keeping rows whole."""
    for batch in batches:
        values = batch[name]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(run_boundaries(cumulative_sizes // size)):
            yield batch.slice(start, stop - start)


def map_groups(
    df: DataFrame,
    key: str,
    task: Callable[[Iterable[pa.Table]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Group by an integer ``key`` and pass ``task`` an iterator of Arrow tables, one per group.

    The caller must bound the size of every group. Unlike ``applyInArrow``, this has little
    per-group overhead and lets the task batch the results of many groups.
    """

    def iter_groups(batches: Batches) -> Iterator[pa.Table]:
        buffered, current_key = [], None
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise(run_boundaries(keys)):
                if buffered and keys[start] != current_key:
                    yield pa.Table.from_batches(buffered).combine_chunks()
                    buffered = []
                buffered.append(batch.slice(start, stop - start))
                current_key = keys[start]
        if buffered:
            yield pa.Table.from_batches(buffered).combine_chunks()

    partitioned_df = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        partitioned_df, lambda batches: task(iter_groups(batches)), schema
    )


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element in a flattened list column."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a numeric list column, treating null as an empty list."""
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), lists.flatten().to_numpy(zero_copy_only=False)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix with one row per list."""
    return from_list_array(lists)[1].reshape(len(lists), -1)


def from_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array that has no nulls."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return offsets - offsets[0], data


def to_string_array(offsets: np.ndarray, data: np.ndarray) -> pa.StringArray:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        np.ascontiguousarray(data)
    )
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.StringArray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace: space and the characters from tab to carriage return."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    words_before = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = words_before[tokens.offsets.to_numpy()]
    return TokenizedTexts(offsets, encoded.indices.to_numpy(), encoded.dictionary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
