import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from playmart.llm.arrays import lengths_to_offsets
from playmart.llm.jobs import document_token_counts
from playmart.llm.token_counts import Trie, count_tokens, token_totals
from playmart.llm.vocabulary import load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_same_rows,
    make_df,
    read_table_rows,
    with_conflicting_columns,
)


def test_trie_stores_shared_prefixes_once():
    words = [b"car", b"card", b"care", b"cat", b"dar"]
    trie = Trie.of_sorted(
        np.frombuffer(b"".join(words), np.uint8),
        lengths_to_offsets(np.array(list(map(len, words)))),
    )

    def get_prefix(node: int) -> bytes:
        return (
            get_prefix(trie.parent[node]) + bytes([trie.symbol[node]]) if node else b""
        )

    assert list(map(get_prefix, trie.terminals)) == words
    assert len(trie.parent) == len({word[:size] for word in words for size in range(5)})


def test_token_counts_match_sentencepiece_on_edge_cases(spark, model):
    processor = SentencePieceProcessor(model_file=model)
    rows = [*EDGE_CASE_ROWS, (1, "\U0010ffff \u07ff \uabcd")]
    counts_df = count_tokens(with_conflicting_columns(make_df(spark, rows)), model)
    expected = [(doc_id, len(processor.encode(text or ""))) for doc_id, text in rows]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)
    assert_passed_through(counts_df, "n_tokens")


def test_unigram_scores_match_reference_viterbi_on_full_text(spark, merge_model):
    processor = SentencePieceProcessor(model_file=merge_model)
    scores = load_vocabulary(merge_model).scores
    score_by_piece = {
        processor.id_to_piece(piece_id): scores[piece_id]
        for piece_id in range(259, processor.vocab_size())
    }
    for row in count_tokens(make_df(spark, EDGE_CASE_ROWS), merge_model).collect():
        text, best = processor.normalize(row.text or ""), [(0.0, 0)]
        for end in range(1, len(text) + 1):
            candidates = [
                (best[start][0] + score_by_piece[text[start:end]], best[start][1] + 1)
                for start in range(max(end - 16, 0), end)
                if text[start:end] in score_by_piece
            ]
            best.append(
                max(
                    candidates,
                    default=(
                        best[-1][0] + scores[0],
                        best[-1][1] + len(text[end - 1].encode()),
                    ),
                )
            )
        assert (row.unigram_score, row.n_unigram_tokens) == (
            pytest.approx(best[-1][0]),
            best[-1][1],
        )


def test_token_totals_include_null_group(spark, merge_model):
    rows = [("the cat", "en"), ("the", "en"), (None, None)]
    counts_df = count_tokens(
        make_df(spark, rows, "text string, lang string"), merge_model
    )
    assert_same_rows(
        token_totals(counts_df, ["lang"]),
        [("en", 2, 10, 3, 10 / 3), (None, 1, 0, 0, None)],
    )


def test_empty_input_returns_no_rows(spark, merge_model):
    assert count_tokens(make_df(spark, []), merge_model).collect() == []


def test_job_counts_tokens_for_every_document(spark, small_dir, merge_model):
    processor = SentencePieceProcessor(model_file=merge_model)
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    counts_df = document_token_counts(spark, small_dir).select("doc_id", "n_tokens")
    assert_same_rows(
        counts_df, [(doc_id, len(processor.encode(text))) for doc_id, text in rows]
    )
