import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from playmart.llm.arrays import suffix_array
from playmart.llm.jobs import sentence_pieces
from playmart.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_same_rows,
    make_df,
    read_table_rows,
    with_conflicting_columns,
)


@given(
    st.lists(st.sampled_from([[0], [1], [300], [1, 0] * 40, [1] * 70]), max_size=12),
    st.integers(1, 90),
)
def test_suffix_array_sorts_fully_or_to_given_depth(chunks, depth):
    text = [symbol for chunk in chunks for symbol in chunk]
    assert suffix_array(np.array(text, int)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    prefixes = [
        text[start : start + depth]
        for start in suffix_array(np.array(text, int), depth)
    ]
    assert prefixes == sorted(prefixes)


def test_piece_ids_match_sentencepiece_on_edge_cases_and_random_text(spark, model):
    processor = SentencePieceProcessor(model_file=model)
    rng = random.Random(1)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, processor.vocab_size())
    ]
    rows = EDGE_CASE_ROWS + [
        (0, "".join(rng.choices(pieces[: rng.choice([40, 900, None])], k=30)))
        for _ in range(500)
    ]
    encoded_df = encode_pieces(with_conflicting_columns(make_df(spark, rows)), model)
    expected = [
        (doc_id, processor.encode(text or ""), True, text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(
        decode_pieces(encoded_df, model).select(
            "doc_id", "piece_ids", "round_trip", "decoded"
        ),
        expected,
    )
    assert_passed_through(encoded_df, "piece_ids")


def test_lossy_encoding_sets_round_trip_to_false(spark, merge_model):
    assert (
        not encode_pieces(make_df(spark, [(1, "a▁b")]), merge_model).first().round_trip
    )


def test_decode_handles_null_special_and_invalid_ids(spark, merge_model):
    rows = [
        (1, None),
        (2, []),
        (3, [1, 264, 2]),
        (4, [264, None, 99_999, -1]),
        (5, [264, 3 + 0xFF]),
    ]
    decoded_df = decode_pieces(
        make_df(spark, rows, "doc_id long, piece_ids array<int>"), merge_model
    )
    assert_same_rows(
        decoded_df.drop("piece_ids"),
        [(1, ""), (2, ""), (3, "a"), (4, "a" + " ⁇ " * 3), (5, "a\ufffd")],
    )


def test_empty_input_returns_no_rows(spark, merge_model):
    assert (
        decode_pieces(
            encode_pieces(make_df(spark, []), merge_model), merge_model
        ).collect()
        == []
    )


def test_job_encodes_every_document(spark, small_dir, merge_model):
    processor = SentencePieceProcessor(model_file=merge_model)
    rows = [
        (doc_id, processor.encode(text))
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        sentence_pieces(spark, small_dir),
        [(doc_id, ids, len(ids), True) for doc_id, ids in rows],
    )
