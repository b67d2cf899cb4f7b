"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the columns of ``docs``. Null and empty texts, duplicate rows and extra columns
are handled as documented by each stage's operator. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from meterlake.llm import bpe, mixing, queries, simhash
from meterlake.llm.columns import unique_column_name
from meterlake.llm.secret_examples import generate_synthetic_findings
from meterlake.llm.secret_scan import train_secret_forest
from meterlake.llm.vocabularies import vocabulary_path
from meterlake.sources.scratch import as_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by a quality classifier trained on ``labels`` in ``sf_dir``."""
    score_col = unique_column_name(docs, "score")
    scored_df = docs.withColumn(
        score_col, queries.fit_quality_model(docs, sf_dir).chance(docs)
    )
    return scored_df.filter(col(score_col) >= 0.5).drop(score_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each SimHash group."""
    return simhash.drop_near_duplicates(docs, **queries.SIMHASH)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No documents are dropped."""
    redacted_df = train_secret_forest(generate_synthetic_findings(spark)).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of the word count."""
    _, sampling_plan = mixing.mix_sources(docs, **queries.MIXTURE)
    return mixing.resample_documents(docs, sampling_plan)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``; ``round_trip`` flags whether they decode to the original."""
    codec = bpe.BytePairCodec(spark, vocabulary_path(queries.MULTILINGUAL_RANKS))
    return codec.encode_documents(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs
