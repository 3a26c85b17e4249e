import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from switchtally.llm import queries
from switchtally.llm.piece_lattice import SCORE_UNIT
from switchtally.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    nth_segmentation,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file(queries.PIECE_MODEL)


def segmentations(spark, texts, path, nbest_size):
    """Return the n-best segmentations of each text as (score, piece IDs) pairs."""
    ranked = F.array_compact(F.array(*map(nth_segmentation, range(nbest_size)))).alias(
        "ranked"
    )
    rows = collect_sorted_by_id(
        encode_pieces(documents(spark, texts), path, nbest_size).select("*", ranked)
    )
    scores = (
        [row.score, *(alternative.score for alternative in row.alternatives)]
        for row in rows
    )
    return [
        list(zip(row_scores, row.ranked, strict=True))
        for row_scores, row in zip(scores, rows)
    ]


def enumerate_segmentations(pieces, text):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in pieces:
            yield from (
                [pieces[text[:end]], *rest]
                for rest in enumerate_segmentations(pieces, text[end:])
            )


def build_unigram_model(scores):
    """Serialize a synthetic unigram model without byte fallback pieces as protobuf."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    unknown_piece = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    pieces = (
        encode_field(
            1,
            encode_field(1, text.encode()) + b"\x15" + struct.pack("<f", scores[text]),
        )
        for text in scores
    )
    return (
        unknown_piece
        + b"".join(pieces)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


def test_nbest_segmentations_match_brute_force(spark, path):
    texts = ["a", "the rein", "on on on", "  x", "unable, été", "aaaaaaaa"]
    vocabulary = PieceCodec(path).vocabulary
    for text, nbest in zip(texts, segmentations(spark, texts, path, 8)):
        candidates = enumerate_segmentations(vocabulary.pieces, f" {text}".encode())
        scores = {
            tuple(ids): vocabulary.scores[ids].sum() * SCORE_UNIT for ids in candidates
        }
        assert [score for score, _ in nbest] == sorted(scores.values(), reverse=True)[
            :8
        ]
        assert [scores.pop(tuple(ids)) for _, ids in nbest] == [
            score for score, _ in nbest
        ]


def test_unigram_ranking_matches_sentencepiece(spark, tmp_path):
    rng = random.Random(17)
    model_file = tmp_path / "unigram.model"
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    }
    pieces.update("▁abc")
    model_file.write_bytes(
        build_unigram_model({piece: -rng.uniform(2, 9) for piece in sorted(pieces)})
    )
    processor = SentencePieceProcessor(model_file=str(model_file))
    texts = ["abcab cabbac", "cbaabc?ab bca", "acbbcaacb"]
    for text, nbest in zip(texts, segmentations(spark, texts, str(model_file), 6)):
        assert [ids for _, ids in nbest] == processor.nbest_encode_as_ids(text, 6)


def test_edge_case_segmentations_round_trip(spark, path):
    processor = SentencePieceProcessor(model_file=path)
    for text, nbest in zip(
        EDGE_CASE_TEXTS, segmentations(spark, EDGE_CASE_TEXTS, path, 3), strict=True
    ):
        # An empty text has only one segmentation, and the whitespace-only text has two.
        assert [processor.decode(ids) for _, ids in nbest] == (
            [text] * (3 if text.strip() else 2) if text else [""]
        )
    decoded_df = encode_pieces(documents(spark, EDGE_CASE_TEXTS), path, 1).withColumn(
        "text", decode_pieces("ids", path)
    )
    assert [(row.text, row.round_trip) for row in collect_sorted_by_id(decoded_df)] == [
        (text or "", True) for text in EDGE_CASE_TEXTS
    ]


def test_decodes_sentencepiece_ids_and_handles_invalid_ids(spark, path):
    processor = SentencePieceProcessor(model_file=path)
    id_lists = [
        processor.encode(" Grüße 😀\n", add_bos=True, add_eos=True),
        None,
        [],
        [processor.piece_to_id("<0xFF>")],
    ]
    id_lists.append([processor.piece_to_id("a"), -1, None])
    rows = (
        spark.createDataFrame(pa.table({"ids": id_lists}))
        .select(decode_pieces("ids", path))
        .collect()
    )
    assert [text for (text,) in rows] == [" Grüße 😀\n", None, "", "�", "a ⁇  ⁇ "]


def test_literal_whitespace_marker_fails_round_trip_check(path):
    assert PieceCodec(path).encode(pa.array(["a▁b"]), 1)[3].to_pylist() == [False]
