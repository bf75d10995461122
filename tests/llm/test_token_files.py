import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm.arrays import lengths_to_offsets
from playmart.llm.frame_of_reference import BLOCK, pack, unpack
from playmart.llm.jobs import WORD_TOKENIZER, packed_token_files
from playmart.llm.storage import whole_file
from playmart.llm.token_files import (
    TokenFileWriter,
    read_ids,
    read_token_files,
    write_token_files,
)
from playmart.llm.vocabulary import tokenizer_file
from playmart.llm.word_encoder import TextEncoder, WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    make_df,
    read_table_rows,
    with_conflicting_columns,
)

CHARACTERS = st.sampled_from("aZs'.!,^ \n\x1c7Σ\u0301\u0338\u00a0") | st.characters(
    codec="utf-8"
)


def reference_token_stream(rows: list[tuple], tokenizer_name: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    stream = []
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stream.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return stream


@given(
    st.lists(
        st.tuples(st.integers(0, 2**32 - 1) | st.integers(0, 300), st.integers(1, 150)),
        max_size=20,
    ),
    st.sampled_from([0.0, 0.5, 0.9, 1.0]),
)
def test_blocks_round_trip(runs, percentile):
    values = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint32
    )
    packed, sizes = pack(values, percentile)
    assert (
        unpack(packed, lengths_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = 1_000_000 + np.arange(BLOCK) % 8
    values[77] += 60_000
    header_bytes = 7
    bit_plane_bytes = 3 * BLOCK // 8
    exception_bytes = 1 + 2
    assert pack(values)[1].tolist() == [
        header_bytes + bit_plane_bytes + exception_bytes
    ]


def test_token_file_is_written_atomically_and_supports_random_access(tmp_path):
    ids = np.random.default_rng(0).zipf(1.3, 1000).astype(np.uint32)
    with whole_file(tmp_path.as_uri(), "ids.bin") as stream:
        writer = TokenFileWriter(stream, 0.9)
        for chunk in np.split(ids, [5, 5, 400]):
            writer.append(chunk)
        writer.finish()
        assert not (tmp_path / "ids.bin").exists()
    for start, end in [(0, 1000), (0, 0), (127, 129), (256, 384), (999, 1000)]:
        assert (
            read_ids((tmp_path / "ids.bin").as_uri(), start, end).tolist()
            == ids[start:end].tolist()
        )
    with pytest.raises(ValueError):
        read_ids((tmp_path / "ids.bin").as_uri(), 0, 1001)


@pytest.fixture(scope="module")
def encoders() -> tuple[TextEncoder, WordEncoder]:
    tokenizer_json = Path(tokenizer_file(WORD_TOKENIZER)).read_text("utf-8")
    return TextEncoder(tokenizer_json), WordEncoder(tokenizer_json)


@settings(max_examples=300)
@given(st.lists(st.text(CHARACTERS), min_size=1))
def test_word_encoder_matches_text_encoder(encoders, texts):
    text_encoding, word_encoding = (
        [part.tolist() for part in encoder.encode(pa.array(texts))]
        for encoder in encoders
    )
    assert word_encoding == text_encoding


def test_word_encoder_matches_text_encoder_on_all_latin1_pairs(encoders):
    texts = pa.array(
        [
            " ".join(chr(first) + chr(second) for second in range(256))
            for first in range(256)
        ]
    )
    text_encoding, word_encoding = (
        [part.tolist() for part in encoder.encode(texts)] for encoder in encoders
    )
    assert word_encoding == text_encoding


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_cases_round_trip_in_order(spark, tmp_path, name, by_word):
    path = str(tmp_path / "token files")
    write_token_files(
        with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS)),
        path,
        tokenizer_file(name),
        2,
        by_word=by_word,
    )
    assert len(list(Path(path).glob("tokens-*.bin"))) > 1
    assert_same_rows(
        read_token_files(spark, path), reference_token_stream(EDGE_CASE_ROWS, name)
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_df(spark, []), path, tokenizer_file(name), 2)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        make_df(spark, []), str(tmp_path), tokenizer_file(WORD_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_job_round_trips_every_document(spark, small_dir):
    stream = reference_token_stream(
        read_table_rows(small_dir, "documents", "doc_id", "text"), WORD_TOKENIZER
    )
    assert_same_rows(
        packed_token_files(spark, small_dir),
        [(*index_entry, zlib.crc32(ids)) for *index_entry, ids in stream],
    )
