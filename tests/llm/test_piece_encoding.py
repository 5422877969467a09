import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, sort_rows
from tonewatch.llm import piece_encoding
from tonewatch.llm.piece_model import PieceModel
from tonewatch.session import create_literal_df

FRAGMENTS = [*"ab ▁\t\n\r.é漢🙂ﬁ㈱Ａ　​\x01", "é", "ｶﾞ", "   ", " the", "가"]


def load_reference_processor(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.serialized)


def generate_random_texts():
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1_500)]


@pytest.fixture(scope="module")
def nfkc():
    return (
        Path(sentencepiece.__file__).parent / "package_data" / "nmt_nfkc.bin"
    ).read_bytes()


@pytest.mark.parametrize("squeezes", [False, True])
@pytest.mark.parametrize("adds_prefix", [False, True])
@pytest.mark.parametrize("mapped", [False, True])
def test_ids_spans_and_decoding_match_sentencepiece(
    piece_model, nfkc, mapped, adds_prefix, squeezes
):
    model = PieceModel.parse(
        piece_model.with_normalizer(nfkc * mapped, adds_prefix, squeezes)
    )
    texts = generate_random_texts()
    processor = load_reference_processor(model)
    ids, starts, ends = piece_encoding.Encoder(model, add_end=False).encode(
        pa.array(texts)
    )

    assert ids.to_pylist() == processor.encode(texts)
    assert piece_encoding.Decoder(model).decode(ids) == processor.decode(
        ids.to_pylist()
    )
    for text, token_starts, token_ends in zip(
        texts, starts.to_pylist(), ends.to_pylist(), strict=True
    ):
        surfaces = [
            text.encode()[a:b].decode()
            for a, b in zip(token_starts, token_ends, strict=True)
        ]
        assert surfaces == [
            piece.surface for piece in processor.encode_as_proto(text).pieces
        ]


def test_edge_case_texts_round_trip(spark, piece_model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    processor = load_reference_processor(piece_model)
    docs_df = create_documents_df(spark, rows)
    encoded_df = piece_encoding.encode(
        docs_df, piece_model, keep=["doc_id", "text", "ids"], round_trip=True
    )
    encoded_rows = encoded_df.collect()

    assert sort_rows(row[:2] for row in encoded_rows) == sort_rows(rows)
    for row in encoded_rows:
        text = row.text or ""
        assert row.ids == [*processor.encode(text), processor.eos_id()]
        assert row.decoded == processor.decode(row.ids)
        assert (
            b"".join(
                text.encode()[a:b] for a, b in zip(row.starts, row.ends, strict=True)
            )
            == text.encode()
        )
    decoded_rows = piece_encoding.decode(encoded_df, piece_model).collect()
    assert sort_rows(decoded_rows) == sort_rows(
        (row.doc_id, row.decoded) for row in encoded_rows
    )


def test_decode_handles_empty_control_and_invalid_ids(spark, piece_model):
    id_lists = [
        None,
        [],
        [1, 2],
        [None, -1, 32_000],
        [3 + 0xE2, 3 + 0x82, 1_000],
        [3 + 0x20, 261],
    ]
    ids_df = create_literal_df(
        spark, list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    expected = [
        "",
        "",
        "",
        *load_reference_processor(piece_model).decode([[0, 0, 0], *id_lists[4:]]),
    ]
    assert sorted(piece_encoding.decode(ids_df, piece_model).collect()) == list(
        enumerate(expected)
    )


def test_encode_handles_invalid_utf8_and_empty_input(spark, piece_model):
    # Deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        piece_encoding.encode(invalid_df, piece_model, round_trip=True).first().decoded
        == "a�b"
    )
    assert (
        piece_encoding.encode(create_documents_df(spark, []), piece_model).collect()
        == []
    )
