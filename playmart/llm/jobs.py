"""Predefined corpus jobs. Each applies one operator to a full table in a data directory and returns per-row results.

Texts and files are summarized by size and digest, so two runs or two copies are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    map_filter,
    sha2,
    size,
    sort_array,
)

from playmart.llm.decontamination import mark_contamination
from playmart.llm.frames import utf8
from playmart.llm.pieces import encode_pieces
from playmart.llm.quality import score_quality
from playmart.llm.repeats import mark_repeats
from playmart.llm.sharding import assign_shards
from playmart.llm.simhash import near_duplicate_groups
from playmart.llm.token_counts import count_tokens
from playmart.llm.token_files import read_token_files, write_token_files
from playmart.llm.vocabulary import tokenizer_file
from playmart.llm.warc_reader import read_warc, with_revisited
from playmart.llm.warc_writer import PAGE_ID_FIELD, write_warc
from playmart.scratch import materialize, scratch_path

SHARDS = 40
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards with equal row counts. ``size`` includes 16 bytes of framing overhead."""
    metadata_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(utf8()).cast("long") + 16).alias("size"),
        crc32(utf8()).alias("text_crc32"),
    )
    sharded_df = assign_shards(materialize(metadata_df, "described"), SHARDS)
    null_grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        *metadata_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        null_grown_shard,
        "row_no",
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    encoded_df = encode_pieces(
        read_corpus_table(spark, data_dir), tokenizer_file(PIECE_MODEL)
    )
    return encoded_df.select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        "round_trip",
    )


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to packed binary files, then read them back and summarize each document."""
    path = scratch_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir),
        path,
        tokenizer_file(WORD_TOKENIZER),
        END_ID,
        by_word=True,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token counts, with its language and source for budgeting a training mix."""
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_file(PIECE_MODEL)
    )
    n_bytes = length(utf8()).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        "lang",
        "source",
        n_bytes,
        "n_tokens",
        "n_unigram_tokens",
        "unigram_score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining bytes."""
    n_bytes = length(utf8()).cast("long")
    return mark_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("repeated").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, then read them back and summarize each page, resolving revisit records."""
    path = scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    summary_cols = {
        "page_id": col("fields")[PAGE_ID_FIELD.lower()].cast("long"),
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    reference_fields = map_filter(
        "fields", lambda name, _: name.isin("warc-record-id", "warc-refers-to")
    )
    records_df = (
        read_warc(spark, path)
        .withColumns(summary_cols | {"fields": reference_fields})
        .drop("payload")
    )
    return with_revisited(
        materialize(records_df, "records"), list(summary_cols)
    ).select(
        "page_id",
        *(
            coalesce(col("revisited")[name], name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("revisited.page_id").alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and a digest of the matched items."""
    marked_df = mark_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return marked_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, distance from its language/source cohort, and quality filter result."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return score_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id", *stat_cols, "base_failed", "kept", "distance"
    )


_ALL_JOBS = (
    shuffled_shards,
    sentence_pieces,
    packed_token_files,
    document_token_counts,
    simhash_groups,
    repeated_passages,
    archived_pages,
    benchmark_overlap,
    quality_verdicts,
)
JOBS = {job.__name__: job for job in _ALL_JOBS}
