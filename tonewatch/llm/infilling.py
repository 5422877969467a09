"""The fill-in-the-middle (FIM) transformation and its inverse.

Each text is split at two random points and the middle span is moved to the end, so that an
autoregressive model learns infilling (Bavarian et al., "Efficient Training of Language Models to
Fill in the Middle", 2022). Split points are located with :mod:`~tonewatch.llm.unit_marks`, without
materialising the individual units.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    conv,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from tonewatch.llm.batches import (
    column,
    from_string_array,
    map_rows,
    text_or_empty,
    to_matrix,
    to_string_array,
)
from tonewatch.llm.unit_marks import UNIT_END_MARKERS, UnitBoundaries

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
INFILLING_SCHEMA = (
    "n long, form string, prefix_chars long, middle_chars long, output string"
)


@dataclass(frozen=True)
class FillInMiddle:
    """Apply FIM to ``percent`` of the texts. Of those, ``suffix_first_percent`` use
    suffix-prefix-middle (SPM) order and the rest use prefix-suffix-middle (PSM). Each span is
    preceded by its sentinel; ``sentinels`` lists them in prefix, suffix, middle order. Texts are
    split on ``unit`` boundaries: ``token``, ``character`` or ``line``."""

    percent: int = 50
    suffix_first_percent: int = 80
    unit: str = "token"
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    seed: int = 42

    def __post_init__(self):
        if self.unit not in UNIT_END_MARKERS:
            raise ValueError(f"The unit must be one of {', '.join(UNIT_END_MARKERS)}")
        is_nested = any(a in b for a, b in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if is_nested or any(
            b.startswith(a[n:]) for a, b in pairs for n in range(1, len(a))
        ):
            raise ValueError(
                "Sentinels that can overlap would make an output ambiguous"
            )

    def transform(
        self,
        documents_df: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``keep`` columns with each text's unit count ``n``, ``form`` and ``output``.

        ``form`` is ``plain``, ``psm`` or ``spm``. ``prefix_chars`` and ``middle_chars`` are span
        lengths in code points, or null for plain rows. All random choices derive from the SHA-256
        of the seed and the id, so results are deterministic across reruns and task retries.

        Null text is treated as empty. Empty texts and texts containing a sentinel stay plain. If
        the split points coincide, the middle span is empty. A null id is hashed as an empty string.
        Text length is unlimited, duplicate rows get identical results, and empty input produces
        empty output. No shuffle is required.
        """
        text = text_or_empty(text_col)
        random_values = self._draws(id_col)
        has_sentinel = reduce(or_, map(text.contains, self.sentinels))
        inputs = [text, random_values, has_sentinel]
        return map_rows(
            documents_df, inputs, lambda: self._rearrange, INFILLING_SCHEMA, keep
        )

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from an ``output`` and its ``form``."""
        prefix, suffix, middle = self.sentinels

        def extract_span(start_sentinel: str, end_sentinel: str) -> Column:
            return substring_index(
                substring_index(output, end_sentinel, 1), start_sentinel, -1
            )

        infill = substring_index(output, middle, -1)
        return (
            when(
                form == PREFIX_FIRST,
                concat(
                    extract_span(prefix, suffix), infill, extract_span(suffix, middle)
                ),
            )
            .when(
                form == SUFFIX_FIRST,
                concat(
                    extract_span(prefix, middle), infill, extract_span(suffix, prefix)
                ),
            )
            .otherwise(output)
        )

    def _draws(self, id_col: str) -> Column:
        """Derive four pseudorandom uint32 values: two for the split points and two for the form."""
        digest = sha2(concat(lit(f"{self.seed}:"), text_or_empty(id_col)), 256)
        hex_chunks = (substring(digest, 8 * n + 1, 8) for n in range(4))
        return array(*(conv(chunk, 16, 10).cast("long") for chunk in hex_chunks))

    def _rearrange(
        self, texts: pa.Array, random_values: pa.Array, has_sentinel: pa.Array
    ) -> tuple:
        offsets, data = from_string_array(texts)
        starts = offsets[:-1]
        random_values = to_matrix(random_values).T
        units = UnitBoundaries(offsets, data, self.unit)
        unit_offsets = units.rank(offsets)
        num_units = np.diff(unit_offsets)
        is_plain = (
            (num_units == 0)
            | np.array(has_sentinel)
            | (random_values[2] % 100 >= self.percent)
        )
        is_suffix_first = random_values[3] % 100 < self.suffix_first_percent

        split_indices = np.sort(random_values[:2] % (num_units + 1), axis=0)
        split_offsets = np.array([starts, starts], np.int64)
        split_offsets[split_indices > 0] = units.select(
            (unit_offsets[:-1] + split_indices)[split_indices > 0]
        )
        bounds = np.vstack([starts, split_offsets])
        char_counts = np.diff(
            UnitBoundaries(offsets, data, "character").rank(bounds), axis=0
        )

        spans = to_string_array(np.append(bounds.T, len(data)), data)
        form = np.select(
            [is_plain, is_suffix_first], [PLAIN, SUFFIX_FIRST], PREFIX_FIRST
        )
        output = pc.if_else(is_plain, texts, self._join(spans, is_suffix_first))
        return (
            num_units,
            form,
            *(pa.array(counts, mask=is_plain) for counts in char_counts),
            output,
        )

    def _join(self, spans: pa.Array, is_suffix_first: np.ndarray) -> pa.Array:
        """Join ``spans``, a flat array of (prefix, middle, suffix) per text, with the sentinels."""
        prefix_indices = np.arange(0, len(spans), 3)
        swap = is_suffix_first.astype(int)
        sentinels = pa.array(self.sentinels)
        return pc.binary_join_element_wise(
            sentinels.take(swap),
            spans.take(prefix_indices + 2 * swap),
            sentinels.take(1 - swap),
            spans.take(prefix_indices + 2 - 2 * swap),
            sentinels[2],
            spans.take(prefix_indices + 1),
            "",
        )
