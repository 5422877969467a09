"""SentencePiece encoding and decoding, with each token's byte offsets in the original text."""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, transform, when
from sentencepiece import SentencePieceProcessor

from tonewatch.llm.batches import (
    column,
    from_list_array,
    from_string_array,
    map_rows,
    lengths_to_offsets,
    text_or_empty,
    to_list_array,
    to_string_array,
)
from tonewatch.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel
from tonewatch.llm.piece_normalizer import SPACE, AlignedTexts, Normalizer

ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"


def encode(
    documents_df: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row, returning the ``keep`` columns plus ``ids``, ``starts`` and ``ends``.

    Token ids match the sentencepiece library. Token ``i`` spans bytes ``starts[i]`` to ``ends[i]``
    of the text before normalisation. When one character produces several tokens, the last spans the
    character and the others have empty spans, as does the EOS token. With ``round_trip``, the same
    pass adds a ``decoded`` column matching the output of :func:`decode`.

    Null or empty text produces only the EOS token. Invalid UTF-8 is first replaced with U+FFFD.
    Texts are never truncated, duplicate rows are preserved, and empty input returns an empty
    DataFrame. No shuffle is required.
    """

    def make_batch_fn():
        encoder = Encoder(model, add_end)
        decoder = Decoder(model)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            encoded = encoder.encode(texts)
            return [*encoded, decoder.decode(encoded[0])] if round_trip else encoded

        return encode_batch

    schema = f"{ENCODED_SCHEMA}, decoded string" if round_trip else ENCODED_SCHEMA
    return map_rows(
        documents_df,
        [make_valid_utf8(text_or_empty(text_col))],
        make_batch_fn,
        schema,
        keep,
    )


def decode(
    df: DataFrame,
    model: PieceModel,
    ids_col: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode token ids to text, returning the ``keep`` columns plus ``decoded``.

    A null array decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown
    token, and each byte token that is not part of a valid UTF-8 character decodes as U+FFFD.
    """
    unknown_id = int(np.flatnonzero(model.kinds == UNKNOWN)[0])
    vocab_size = len(model.surfaces)
    ids = transform(
        column(ids_col),
        lambda i: when(i.between(0, vocab_size - 1), i)
        .otherwise(unknown_id)
        .cast("int"),
    )

    def make_batch_fn():
        decoder = Decoder(model)
        return lambda id_lists: [decoder.decode(id_lists)]

    return map_rows(df, [ids], make_batch_fn, "decoded string", keep)


class Encoder:
    """Normalises text, tokenizes each distinct word once, and maps tokens to source offsets."""

    def __init__(self, model: PieceModel, add_end: bool):
        self._normalizer = Normalizer(model)
        self._segmenter = SentencePieceProcessor(
            model_proto=model.with_normalizer(b"", False, False)
        )
        self._widths = np.array([len(surface) for surface in model.surfaces], np.int32)
        self._end_id = model.end_id if add_end else None
        normal_surfaces = (
            model.surfaces[i] for i in np.flatnonzero(model.kinds == NORMAL)
        )
        self._pieces_span_words = any(
            b" " in surface.lstrip(b" ") for surface in normal_surfaces
        )

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        source_offsets, data = from_string_array(texts)
        aligned = self._normalizer.normalize(source_offsets, data)
        ids = self._segment(aligned)

        byte_offsets = lengths_to_offsets(self._widths[ids])
        offsets = np.searchsorted(byte_offsets, aligned.offsets)
        token_counts = np.diff(offsets)
        has_tokens = np.diff(offsets) > 0
        starts = aligned.origin[byte_offsets[:-1]]
        ends = np.roll(starts, -1)
        ends[offsets[1:][has_tokens] - 1] = aligned.ends[has_tokens]
        text_starts = np.repeat(source_offsets[:-1], token_counts)
        columns = [ids, starts - text_starts, ends - text_starts]

        if self._end_id is not None:
            eos_values = self._end_id, np.diff(source_offsets), np.diff(source_offsets)
            columns = [
                np.insert(c, offsets[1:], v)
                for c, v in zip(columns, eos_values, strict=True)
            ]
            offsets = offsets + np.arange(len(offsets))
        return [to_list_array(offsets, values) for values in columns]

    def _segment(self, aligned: AlignedTexts) -> np.ndarray:
        """Split texts into words, each including its leading spaces, and return their token ids.

        If the vocabulary has tokens that cross word boundaries, each text is tokenized whole.
        """
        is_boundary = np.zeros(len(aligned.data) + 1, bool)
        if not self._pieces_span_words:
            is_space = aligned.data == SPACE
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[aligned.offsets] = True
        words = to_string_array(
            np.flatnonzero(is_boundary), aligned.data
        ).dictionary_encode()
        token_ids = self._segmenter.encode(words.dictionary.to_pylist(), num_threads=1)
        return (
            pa.array(token_ids, pa.list_(pa.int32()))
            .take(words.indices)
            .flatten()
            .to_numpy()
        )


class Decoder:
    def __init__(self, model: PieceModel):
        self._model = model
        self._surfaces = pa.array(model.surfaces, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        offsets, ids = from_list_array(id_lists)
        byte_offsets, data = from_string_array(self._surfaces.take(ids))
        return [
            _decode_utf8(
                data[
                    byte_offsets[start]
                    + self._prefix(ids[start:end]) : byte_offsets[end]
                ]
            )
            for start, end in pairwise(offsets)
        ]

    def _prefix(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip from the decoded text, such as the dummy prefix."""
        model, num_spaces = self._model, 0
        for token_id in ids if model.adds_prefix or model.squeezes_spaces else ():
            surface = model.surfaces[token_id]
            if not surface:
                continue
            if model.kinds[token_id] in (BYTE, UNKNOWN) or not surface.startswith(b" "):
                break
            num_spaces += 1
            if surface != b" " or not model.squeezes_spaces:
                break
        return num_spaces


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", str(data, "utf-8", "surrogateescape"))
