"""Document fingerprints using one-permutation MinHash and only built-in Spark functions.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, "One Permutation Hashing", 2012). Empty bins are filled by probing for a
non-empty bin (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
Only a few low bits are stored per bin, and similarity estimates correct for random collisions
(Li and König, "b-Bit Minwise Hashing", 2010).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tonewatch.llm.batches import passthrough_columns, column, text_or_empty

WORD_BITS = 64
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Number of sequential probes per empty bin before falling back to a single-step search.
PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration. Fingerprints are comparable only if all parameters and the seed match.

    The defaults use 128 bytes and estimate Jaccard similarity with a standard deviation of about
    0.03. The error can be larger for very short texts when two shingles hash to the same bin.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 42

    def __post_init__(self):
        if any(value < 1 or value.bit_count() != 1 for value in (self.bins, self.bits)):
            raise ValueError("The numbers of bins and of bits must be powers of two")
        if self.bits >= WORD_BITS or self.bins * self.bits < WORD_BITS:
            raise ValueError(
                f"A bin must have under {WORD_BITS} bits, and all bins at least that"
            )
        if self.shingle_words < 1:
            raise ValueError("A shingle must have at least one word")

    def fingerprint(self, text: Column) -> Column:
        """Return the bit-packed MinHash signature of a non-null text as an array of longs."""
        return _let(
            self.minima(text), lambda minima: _let(self.densify(minima), self._pack)
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.
        Returns exactly 1 for identical fingerprints, and null if either is null."""
        mismatches = zip_with(
            left, right, lambda a, b: self._count_fields(a.bitwiseXOR(b))
        )
        match_rate = (
            1 - aggregate(mismatches, lit(0), lambda acc, x: acc + x) / self.bins
        )
        collision_prob = 2.0**-self.bits
        unbiased = (match_rate - collision_prob) / (1 - collision_prob)
        return when(left.isNotNull() & right.isNotNull(), greatest(unbiased, lit(0.0)))

    def shingle_hashes(self, text: Column) -> Column:
        """Hash each shingle of lowercased words. A text with too few words forms one shingle."""
        words = array_remove(split(lower(text), WHITESPACE_PATTERN), "")

        def hash_shingles(hashes: Column) -> Column:
            starts = sequence(
                lit(0), greatest(size(hashes) - self.shingle_words, lit(0))
            )
            offsets = range(self.shingle_words)
            return transform(
                starts, lambda i: xxhash64(*(get(hashes, i + n) for n in offsets))
            )

        return _let(
            transform(words, lambda word: xxhash64(lit(self.seed), word)), hash_shingles
        )

    def minima(self, text: Column) -> Column:
        """Return the minimum shingle hash of each bin, or null for an empty bin.

        The hashes are sorted together with one sentinel per bin, the bin's maximum possible value.
        Every bin therefore has a first entry, which is the sentinel only if the bin is empty.
        """
        shift = WORD_BITS - (self.bins.bit_length() - 1)
        low_mask = lit(2**shift - 1)
        bin_ids = sequence(lit(-self.bins // 2).cast("long"), lit(self.bins // 2 - 1))
        sentinels = transform(
            bin_ids, lambda bin_id: shiftleft(bin_id, shift).bitwiseOR(low_mask)
        )

        def select_first_per_bin(sorted_hashes: Column) -> Column:
            def is_first_in_bin(value: Column, index: Column) -> Column:
                previous_bin = shiftright(get(sorted_hashes, index - 1), shift)
                return ~shiftright(value, shift).eqNullSafe(previous_bin)

            return F.filter(sorted_hashes, is_first_in_bin)

        entries = _let(
            sort_array(concat(self.shingle_hashes(text), sentinels)),
            select_first_per_bin,
        )
        return transform(
            entries, lambda value: when(value.bitwiseOR(low_mask) != value, value)
        )

    def densify(self, minima: Column) -> Column:
        """Fill each empty bin with the hash of the first non-empty bin in its probe sequence.

        The probe sequence depends only on the bin, so it is the same for every text. A sparse text
        could need an unbounded number of probes, so after ``PROBES`` misses the sequence continues
        through all bins in hash order. This selects a source bin with the same probability as
        further probing would.
        """
        bin_ids = sequence(lit(0), lit(self.bins - 1))

        def fill_empty_bins(non_empty_bins: Column) -> Column:
            def fill_bin(value: Column, bin_id: Column) -> Column:
                probes = (
                    xxhash64(bin_id, lit(-attempt)) for attempt in range(1, PROBES + 1)
                )
                candidates = (get(minima, self._low_bin(probe)) for probe in probes)
                # A rank's low bits encode its bin, so the minimum rank identifies the source bin.
                ranks = transform(
                    non_empty_bins,
                    lambda source: xxhash64(bin_id, source)
                    .bitwiseAND(-self.bins)
                    .bitwiseOR(source),
                )
                return coalesce(
                    value, *candidates, get(minima, self._low_bin(array_min(ranks)))
                )

            return transform(minima, fill_bin)

        return _let(
            F.filter(bin_ids, lambda bin_id: get(minima, bin_id).isNotNull()),
            fill_empty_bins,
        )

    def _low_bin(self, value: Column) -> Column:
        return value.bitwiseAND(self.bins - 1).cast("int")

    def _pack(self, hashes: Column) -> Column:
        """Pack the bins into longs. Each hash is rehashed with its bin index before truncation;
        otherwise random collisions would be correlated across bins filled from the same source.
        """
        bins_per_word = WORD_BITS // self.bits

        def append_bin(word: Column, bin_id: Column) -> Column:
            field = xxhash64(get(hashes, bin_id), bin_id).bitwiseAND(2**self.bits - 1)
            return shiftleft(word, self.bits).bitwiseOR(field)

        def pack_word(first_bin: Column) -> Column:
            bin_ids = sequence(first_bin, first_bin + bins_per_word - 1)
            return aggregate(bin_ids, lit(0).cast("long"), append_bin)

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_word)), pack_word
        )

    def _count_fields(self, word: Column) -> Column:
        """Count the non-zero bins in a packed word."""
        shifted = (shiftleft(word, n) for n in range(self.bits))
        combined = reduce(lambda a, b: a.bitwiseOR(b), shifted)
        high_mask = sum(1 << n for n in range(self.bits - 1, WORD_BITS, self.bits))
        return bit_count(combined.bitwiseAND(high_mask - 2**WORD_BITS))


def fingerprint_documents(
    documents_df: DataFrame,
    minhash: MinHash = MinHash(),
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    output_col: str = "fingerprint",
) -> DataFrame:
    """Return the ``keep`` columns and a fingerprint of the full text, one row per input row.

    Texts with the same shingle set get the same fingerprint, regardless of case and whitespace.
    Null, empty and blank texts share a fingerprint that is dissimilar to all others. Text length
    is unlimited, duplicate hashes within a bin count once, duplicate rows are preserved, and empty
    input produces empty output. ``output_col`` replaces a ``keep`` column of the same name. No
    shuffle is required.
    """
    keep_cols = map(column, passthrough_columns(keep, [output_col]))
    return documents_df.select(
        *keep_cols, minhash.fingerprint(text_or_empty(text_col)).alias(output_col)
    )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with 16 digits per long."""
    hex_words = transform(
        fingerprint, lambda word: lpad(F.hex(word), WORD_BITS // 4, "0")
    )
    return lower(array_join(hex_words, ""))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if several lambdas use it."""
    return transform(array(value), lambda bound: body(bound))[0]
