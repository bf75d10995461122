"""Write web pages to WARC archives, deduplicating payloads with revisit records."""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sha2,
    struct,
    when,
)

from playmart.llm.frames import settle, utf8
from playmart.llm.storage import create_output_dir, whole_file
from playmart.llm.tasks import BATCH_SIZE, Columns, bounded_slices, map_arrow_partitions
from playmart.llm.warc_format import BLANK_LINE, gzip_member
from playmart.operators.joins import skew_join

# Below this payload size, a revisit record saves no space over a full response record.
MIN_REVISIT_BYTES = 100

# Profile URI that the WARC standard defines for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGE_ID_FIELD = "WARC-Page-ID"

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _encode_target_uri(url: Column) -> Column:
    """Percent-encode whitespace that would break a header line."""
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(url, lit("about:blank"))


def _record_id(page: Column) -> Column:
    """Derive a deterministic, name-based UUID, so a revisit can reference a response written independently."""
    name_hash = md5(concat_ws(" ", "digest", page["id"], page["target"]))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(date: str) -> Column:
    page, first_page = col("page"), col("first")
    is_revisit = coalesce(page > first_page, lit(False))
    http_header = format_string(_HTTP_HEADER, length("payload")).cast("binary")
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": lit(date),
        "WARC-Target-URI": page["target"],
        PAGE_ID_FIELD: page["id"],
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(first_page)),
        "WARC-Refers-To-Target-URI": when(is_revisit, first_page["target"]),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(block),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    return concat(header, lit(BLANK_LINE), block, lit(BLANK_LINE))


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, compress: bool
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"pages-{TaskContext.get().partitionId():06d}.warc" + ".gz" * compress
    n_records = 0
    with whole_file(folder, file_name) as stream:
        for batch in chain([first_batch], batches):
            n_records += len(batch)
            for row_slice in bounded_slices(batch["record"], BATCH_SIZE):
                records = batch["record"][row_slice].to_pylist()
                stream.write(
                    b"".join(map(gzip_member, records) if compress else records)
                )
        n_bytes = stream.tell()
    yield [file_name], [n_records], [n_bytes]


def write_warc(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    compress: bool = True,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory and return the files written.

    Payloads of at least ``MIN_REVISIT_BYTES`` bytes are deduplicated: the page with the lowest ID is written as a
    response and the others as revisits of it. ``date`` is the capture timestamp of all records.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Null IDs sort last, ties are broken
    by URL, and duplicate rows produce duplicate records. Other columns are ignored. Empty input produces an
    empty directory.
    """
    folder = create_output_dir(pages.sparkSession, path)
    page = struct(
        col("page_id").isNull().alias("unnamed"),
        col("page_id").alias("id"),
        _encode_target_uri(col("url")).alias("target"),
    )
    payload = utf8("html")
    hashed_pages = pages.select(
        page.alias("page"), payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    duplicate_digests = (
        hashed_pages.filter(length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page").alias("first"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    with_first_page = skew_join(
        hashed_pages,
        settle(duplicate_digests.drop("copies"), "revisited"),
        ["digest"],
        "left",
    )
    records = with_first_page.select(_serialize_record(date).alias("record"))
    write = partial(_write_archive, folder=folder, compress=compress)
    return settle(
        map_arrow_partitions(
            records, write, "file_name string, n_records long, n_bytes long"
        ),
        "archives",
    )
