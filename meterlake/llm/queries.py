"""Queries that run the corpus operators with production settings on the ``documents`` or ``pages`` table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2

from meterlake.llm import bpe, mixing, quality_rules, simhash, token_files
from meterlake.llm.main_text import extract_main_text
from meterlake.llm.quality_classifier import QualityModel, train_quality_model
from meterlake.llm.secret_examples import generate_synthetic_findings
from meterlake.llm.secret_scan import train_secret_forest
from meterlake.llm.sentence_spans import remove_repeated_spans
from meterlake.llm.toxicity import train_toxicity_model
from meterlake.llm.vocabularies import vocabulary_path
from meterlake.sources.scratch import scratch_path
from meterlake.sources.snapshots import read_table

SIMHASH = {"shingle_words": 4, "max_distance": 4}
MIXTURE = {"weights": (5, 2, 1), "scale": 1.5, "max_epochs": 2}
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def is_holdout() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_holdout())


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    return train_quality_model(docs, read_training_labels(docs.sparkSession, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate secret in the documents with its offset and classification."""
    return train_secret_forest(generate_synthetic_findings(spark)).findings(
        read_documents(spark, data_dir)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID among its near-duplicates."""
    groups_df = simhash.near_duplicate_groups(
        read_documents(spark, data_dir), **SIMHASH
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read back each document's offset and checksum."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, data_dir), path, vocabulary_path(TOKENIZER), END_ID
    )
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen spans removed, along with the amount removed."""
    return remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token IDs and decoded bytes."""
    codec = bpe.BytePairCodec(spark, vocabulary_path(MULTILINGUAL_RANKS))
    round_trip = codec.round_trip(col("text"))
    return read_documents(spark, data_dir).select(
        "doc_id",
        (length(round_trip["packed_ids"]) / 4).cast("bigint").alias("n_tokens"),
        sha2(round_trip["packed_ids"], 256).alias("ids_sha256"),
        sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    mixture_df = mixing.apply_mixture(
        *mixing.mix_sources(read_documents(spark, data_dir), **MIXTURE)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixture_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the threshold."""
    docs = read_documents(spark, data_dir)
    scored_df = fit_quality_model(docs, data_dir).score(docs)
    return scored_df.select(
        "doc_id", is_holdout().alias("held_out"), "quality_score", "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored_df = train_toxicity_model(docs, read_training_labels(spark, data_dir)).score(
        docs
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_holdout().alias("held_out"), "score", predicted, "passages"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails a base rule, and the first rule to reject it."""
    flagged_df = quality_rules.measure_and_apply_rules(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    base_rules = quality_rules.base_rules(quality_rules.Measures.of_columns())
    return flagged_df.withColumn(
        "base_failed", reduce(or_, (rule.rejects for rule in base_rules))
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
