"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the
last return documents with the input schema. Every stage processes long texts without truncation, passes through
extra columns regardless of name, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from playmart.filesystem import UniqueDirectory, exists, write_text_atomic, read_text
from playmart.llm.decontamination import decontaminate
from playmart.llm.jobs import PIECE_MODEL, read_corpus_table
from playmart.llm.pieces import encode_pieces
from playmart.llm.quality import drop_low_quality
from playmart.llm.repeats import remove_repeats
from playmart.llm.simhash import drop_near_duplicates
from playmart.llm.vocabulary import tokenizer_file
from playmart.scratch import scratch_path, scratch_scope, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped. Duplicate rows get the same result. Id, language and source may be null.
    """
    return drop_low_quality(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each cluster of near duplicates.

    Null and blank texts form one cluster. Null ids sort last. Exactly one row is kept among ties or duplicates.
    """
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that appear in an earlier document, and drop documents with no content left.

    Null or empty texts and rows with a null id are unchanged. Rows that share an id are not deduplicated
    against each other.
    """
    return remove_repeats(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that overlap the benchmark in ``sf_dir``, and drop documents that are mostly contaminated.

    Null and empty texts are kept. Each row is evaluated independently, regardless of its id.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Add each document's token ids, token count, and whether the ids decode back to its text.

    Null and empty texts have no tokens. All rows are kept. Output columns overwrite input columns of the same name.
    """
    encoded = encode_pieces(docs, tokenizer_file(PIECE_MODEL))
    return encoded.withColumn("n_pieces", size("piece_ids").cast("long"))


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result and deleting its scratch tables."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline like ``run``, but checkpoint each stage under ``output`` and skip completed stages.

    A stage is complete once a commit marker points to its directory, so partial output from an interrupted run
    is never read. Input changes are not detected; use a new ``output`` to reprocess.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        marker_path = f"{output}/{name}.receipt"
        if not exists(spark, marker_path):
            path = UniqueDirectory(spark, output, name).path
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(path)
            write_text_atomic(spark, marker_path, path.rpartition("/")[2])
        docs = spark.read.parquet(f"{output}/{read_text(spark, marker_path)}")
    return docs
