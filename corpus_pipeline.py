"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, encode.

Each stage takes the Spark session, the previous stage's output, and the data directory.
Filter stages preserve all input columns, regardless of name. Null text is treated as empty, so
the quality rules drop it. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinghouse.llm import (
    decontamination,
    pieces,
    quality_classifier,
    quality_rules,
    simhash,
)
from filinghouse.llm.queries import PIECE_MODEL, read_table, tokenizer_file_path
from filinghouse.llm.sampling import in_fold
from filinghouse.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with the quality classifier, holding out 20% of the labels for testing."""
    train_labels = read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))
    return quality_classifier.filter_high_quality(
        docs, quality_classifier.fit(docs, train_labels)
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality_rules.filter_by_rules(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID per near-duplicate group and one row per ID."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    matches = decontamination.find_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize text, returning ``doc_id``, ``ids``, ``n_tokens`` and a lossless round-trip flag."""
    encoded = pieces.round_trip(
        docs.select("doc_id", "text"), tokenizer_file_path(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_within_rules),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
