"""Queries that run each operator on a full table in a data folder, using production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinghouse.llm import (
    decontamination,
    html_extraction,
    language_id,
    lm_scoring,
    pieces,
    quality_classifier,
    quality_rules,
    simhash,
    token_files,
)
from filinghouse.llm.sampling import in_fold
from filinghouse.llm.suffix_tree import ROOT
from filinghouse.scratch import new_scratch_folder
from filinghouse.sources.dataset import Dataset

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the data folder without enforcing a schema."""
    return spark.read.parquet(Dataset(spark, folder).path(name))


def tokenizer_file_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the local ``TOKENIZER_DIR``."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return f"{folder}/{name}"


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(7, 2)
    model = lm_scoring.fit(docs.filter(~held_out))
    return lm_scoring.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(model.tree.total[ROOT])).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = language_id.fit(docs.filter(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "cross_entropy",
        (F.col("language") == language_id.UNDETERMINED).alias("uncertain"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near-duplicates."""
    groups = simhash.find_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pieces.round_trip(docs, tokenizer_file_path(PIECE_MODEL)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_extraction.extract(pages, html_extraction.fit_to_markup(pages)).drop(
        "html"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.with_quality_metrics(docs).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained on four of five label folds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(5, 0)
    classifier = quality_classifier.fit(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = quality_classifier.classify(docs, classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and return an index of the files' contents."""
    docs = read_table(spark, folder, "documents")
    output_folder = new_scratch_folder(spark)
    token_files.write_tokens(
        docs, output_folder, tokenizer_file_path(BYTE_TOKENIZER), EOS_TOKEN_ID
    )
    tokenized_docs = token_files.read_documents(spark, output_folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def contamination_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark item, along with the best match if any."""
    docs = read_table(spark, folder, "documents")
    matches = decontamination.find_matches(docs, read_table(spark, folder, "benchmark"))
    return decontamination.flag_documents(docs, matches)
