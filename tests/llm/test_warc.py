"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from playmart.llm.jobs import archived_pages
from playmart.llm.warc_reader import read_warc, with_revisited
from playmart.llm.warc_writer import write_warc
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    make_df,
    read_table_rows,
    with_conflicting_columns,
    write_rows,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: two\r\n lines\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (
            len(block),
            block,
        )
    )


def reference_report(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, report = {}, []
    for page_id, html in sorted(pages):
        payload = (html or "").encode()
        is_revisit = (
            first_id_by_payload.setdefault(payload, page_id) != page_id
            and len(payload) >= 100
        )
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        report.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return report


@pytest.mark.parametrize("split_bytes", [211, 1 << 20])
def test_archives_embedded_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, split_bytes
):
    def wrap_in_gzip(content: bytes) -> bytes:
        return gzip.compress(content, compresslevel=0)

    embedded_records = record(b"decoy") * 8 + wrap_in_gzip(record(b"zipped decoy")) * 4
    # The last record embedded in the fourth payload ends at the same offset as its enclosing record, so it chains to the next real record.
    blocks = [
        b"first",
        embedded_records,
        b"",
        embedded_records + record(b"joins")[:-4],
        b"WARC/1.0\r\n\x1f\x8b\x08",
        b"last",
    ]
    (tmp_path / "deep down").mkdir()
    (tmp_path / "deep down" / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join(wrap_in_gzip(record(block)) for block in blocks)
    )
    (tmp_path / "empty.warc").touch()
    records = sorted(
        read_warc(spark, str(tmp_path), split_bytes).collect(),
        key=lambda row: (row.path, row.offset),
    )
    assert [row.payload for row in records] == blocks * 2
    assert {row.fields["x-note"] for row in records} == {"two lines"}


def test_corrupt_records_are_reported_as_damaged(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record(b"whole") + record(b"cut off")[:-6])
    (tmp_path / "junk.warc").write_bytes(b"junk" + record(b"unreachable"))
    records_df = read_warc(spark, str(tmp_path), 64).select("offset", "record_type")
    assert_same_rows(
        records_df,
        [(0, "resource"), (len(record(b"whole")), "damaged"), (0, "damaged")],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("compress", [True, False])
def test_edge_cases_and_heavily_duplicated_payload_round_trip(
    spark, tmp_path, compress
):
    urls = [None, "", "http://a.example/é x\r\nContent-Length: 0\r\n\r\n"]
    pages = [
        (page_id, urls[i % 3], html) for i, (page_id, html) in enumerate(EDGE_CASE_ROWS)
    ]
    pages += [
        (page_id, "http://b.example", record(b"x" * 99).decode())
        for page_id in [*range(100, 160), 100]
    ]
    manifest = write_warc(
        with_conflicting_columns(make_df(spark, pages, PAGE_SCHEMA)),
        str(tmp_path),
        compress=compress,
    ).collect()
    assert sum(file.n_records for file in manifest) == len(pages)
    for file in manifest:
        content = Path(tmp_path, file.file_name).read_bytes()
        assert len(content) == file.n_bytes
        assert (gzip.decompress(content) if compress else content).startswith(
            b"WARC/1.1\r\n"
        )

    records_df = with_revisited(read_warc(spark, str(tmp_path)), ["payload"])
    restored_df = records_df.selectExpr(
        "bigint(fields['warc-page-id'])", "string(coalesce(revisited.payload, payload))"
    )
    assert_same_rows(restored_df, [(page_id, html or "") for page_id, _, html in pages])
    assert (
        records_df.filter("record_type = 'revisit' AND length(payload) = 0").count()
        == 61
    )


def test_task_retries_do_not_drop_or_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    pages_df = make_df(
        spark,
        [(page_id, "http://a.example", f"{page_id:5000}") for page_id in range(300)],
        PAGE_SCHEMA,
    )
    write_warc(pages_df.mapInArrow(fail_first_attempt, PAGE_SCHEMA), str(tmp_path))
    assert sorted(
        int(row.payload) for row in read_warc(spark, str(tmp_path)).collect()
    ) == list(range(300))


def test_revisits_require_payload_of_at_least_100_bytes(spark, tmp_path):
    pages = list(
        enumerate(["é" * 50, "x" * 99, None, "x" * 99, "", "é" * 50, "é" * 50])
    )
    rows = [(page_id, None, html) for page_id, html in reversed(pages)]
    write_rows(
        tmp_path, "pages", rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    assert_same_rows(archived_pages(spark, str(tmp_path)), reference_report(pages))


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_rows(
        tmp_path, "pages", [], page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_job_round_trips_every_page(spark, small_dir):
    assert_same_rows(
        archived_pages(spark, small_dir),
        reference_report(read_table_rows(small_dir, "pages", "page_id", "html")),
    )
