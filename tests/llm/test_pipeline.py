import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, upper, when
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_same_rows,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_rows,
)

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
    "kept": pa.string(),
}


def run_pipeline(
    spark, folder, documents: list[tuple], benchmark_items: list[tuple]
) -> list:
    rows = [
        (doc_id, text, "en", None, text and len(text) or None, "extra")
        for doc_id, text in documents
    ]
    write_rows(folder, "documents", rows, **COLUMNS)
    write_rows(
        folder, "benchmark", benchmark_items, item_id=pa.int64(), text=pa.string()
    )
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_pipeline_removes_injected_defects_and_preserves_clean_documents(
    spark, tmp_path, merge_model
):
    clean_docs = [(doc_id, generate_text(doc_id, 600)) for doc_id in range(100, 170)]
    passage = " ".join(clean_docs[5][1].split(" ")[100:170])
    benchmark_text = generate_text(999, 25).rstrip(",.\n")
    dirty_docs = [
        (200, generate_text(200, 300).replace(" ", "$$$ ")),
        (201, clean_docs[1][1]),
        (202, clean_docs[2][1] + " more"),
        (203, f"{generate_text(203, 300)}({passage})"),
        (204, f"{generate_text(204, 300)}({benchmark_text})"),
    ]
    result = run_pipeline(
        spark, tmp_path, clean_docs + dirty_docs + EDGE_CASE_ROWS, [(1, benchmark_text)]
    )

    text_by_id = {
        row.doc_id: row.text for row in result if row.doc_id in range(100, 300)
    }
    assert text_by_id == {
        **dict(clean_docs),
        203: f"{generate_text(203, 300)}()",
        204: f"{generate_text(204, 300)}()",
    }
    assert sorted(row.text for row in result if row.doc_id == 3) == sorted(
        [generate_text(3, 80), generate_text(4, 80)]
    )
    processor = SentencePieceProcessor(model_file=merge_model)
    for row in result:
        assert (row.piece_ids, row.round_trip) == (processor.encode(row.text), True)
        assert (row.n_chars, row.kept) == (len(row.text), "extra")


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("simhash_near_dedup", [1, 3, 4]),
        ("suffix_array_dedup", [1, 2, 3, 3, 4, None]),
        ("benchmark_decontamination", [1, 2, 3, 3, 4, None]),
        ("sentencepiece_encoding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, kept_ids):
    write_rows(
        tmp_path,
        "benchmark",
        [(None, None), (1, "")],
        item_id=pa.int64(),
        text=pa.string(),
    )
    input_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 80)),
        (3, generate_text(3, 80)),
        (4, generate_text(4, 20_000)),
        (None, generate_text(3, 80)),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = with_conflicting_columns(
        make_df(spark, [(*row, None, None, None) for row in input_rows], schema)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    output_rows = result_df.select("doc_id", "text").collect()
    assert sorted((row.doc_id for row in output_rows), key=str) == kept_ids and set(
        output_rows
    ) <= set(input_rows)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert_passed_through(
        result_df, *["piece_ids"] * (name == "sentencepiece_encoding")
    )


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    write_rows(
        tmp_path,
        "documents",
        [(1, "a"), (2, None), (3, "c")],
        doc_id=pa.int64(),
        text=pa.string(),
    )
    stage_calls = []

    def drop_null_text(spark, docs_df, sf_dir):
        stage_calls.append("keep")
        return docs_df.filter(col("text").isNotNull())

    def flaky_uppercase(spark, docs_df, sf_dir):
        stage_calls.append("shout")
        should_fail = (col("doc_id") == 3) & lit(stage_calls.count("shout") == 1)
        return docs_df.withColumn(
            "text",
            when(should_fail, raise_error("interrupted")).otherwise(upper("text")),
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("keep", drop_null_text), ("shout", flaky_uppercase)],
    )
    paths = str(tmp_path), str(tmp_path / "output")
    with pytest.raises(PySparkException, match="interrupted"):
        corpus_pipeline.run_with_checkpoints(spark, *paths)
    for _ in range(2):
        assert_same_rows(
            corpus_pipeline.run_with_checkpoints(spark, *paths), [(1, "A"), (3, "C")]
        )
    assert stage_calls == ["keep", "shout", "shout"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == []
