"""Mix data sources to target weights using weighted sampling without replacement.

Each source gets a word budget, which is first filled with as many full epochs as fit. To fill the
remainder, each document is assigned the exponential key -ln(u) / quality (Efraimidis and Spirakis,
2006). Documents are ordered by key, and those whose cumulative size fits the remaining budget get
one extra copy. The draws are hash-based, so results are deterministic across reruns and task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    nanvl,
    size,
    struct,
    try_divide,
    when,
)

from meterlake.llm.columns import (
    count_chars,
    unique_column_name,
    text_or_empty,
    deterministic_uniform,
    split_words,
)
from meterlake.operators.joins import lookup_join
from meterlake.operators.ranking import add_running_total
from meterlake.sources.scratch import as_table

_MIN_QUALITY = 0.01


def measure_documents(docs: DataFrame) -> DataFrame:
    """Add ``size`` (word count) and a ``quality`` score that decreases with the text's symbol ratio."""
    text = text_or_empty()
    symbol_count = count_chars(text, r"\x21-\x2B\x2F\x3A-\x40\x5B-\x60\x7B-\x7E")
    quality = F.pow(1 - symbol_count / greatest(length(text), lit(1)), 4)
    return docs.withColumns(
        {"size": size(split_words(text)).cast("bigint"), "quality": quality}
    )


def compute_source_sizes(doc_metrics: DataFrame) -> DataFrame:
    """Aggregate ``source_size`` and ``n_documents`` per ``source``. Null sources form their own group."""
    aggregations = [
        F.sum(_non_negative_size()).alias("source_size"),
        count("*").alias("n_documents"),
    ]
    return doc_metrics.groupBy("source").agg(*aggregations)


def repeating_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by cycling ``weights`` over the sources in code point order, nulls last."""
    ranked = add_running_total(sources, [col("source").asc_nulls_last()], "source_size")
    weight = lit([float(w) for w in weights])[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def named_weights(sources: DataFrame, weights: Mapping[str | None, float]) -> DataFrame:
    """Add a ``weight`` column by looking up each source name in ``weights``, defaulting to 0."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def compute_source_targets(
    sources: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, splitting ``scale`` times the total size in proportion to ``weight``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed among
    the other sources until none exceeds its cap. Sources without a positive weight get a target of 0.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= words_per_weight * weight)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (scale * total_size - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight * (1 + 1e-14):
            return sources.withColumn("target", least(cap, words_per_weight * weight))
        words_per_weight = next_words_per_weight


def _non_negative_size() -> Column:
    return greatest(col("size").cast("bigint"), lit(0))


def sampling_key(seed: int) -> Column:
    """Return a row's exponential sampling key. Higher-quality documents tend to get lower keys."""
    quality = greatest(
        nanvl(col("quality").cast("double"), lit(0.0)), lit(_MIN_QUALITY)
    )
    return -log(deterministic_uniform(lit(seed), "doc_id")) / quality


def _compute_cutoffs(
    doc_metrics: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Find each source's ``cutoff``: the key where cumulative size is closest to the ``rest`` budget.

    To avoid sorting a whole source in one task, keys are bucketed by range. The bucket totals show
    which bucket exhausts the budget, and only that bucket is sorted. Both steps sort about sqrt(n)
    rows for a source of n documents.
    """
    num_buckets = math.isqrt(budgets.agg(F.max("n_documents")).first()[0] or 0)
    keyed = doc_metrics.select(
        "source", _non_negative_size().alias("size"), sampling_key(seed).alias("key")
    )
    keyed = keyed.withColumn("slice", floor(num_buckets * (1 - 1 / (1 + col("key")))))
    bucket_totals = keyed.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("slice")
    ) - col("words")
    buckets = lookup_join(
        bucket_totals.withColumn("before", preceding_words),
        budgets,
        "source",
        "inner",
        match_nulls=True,
    )
    cutoff_buckets = as_table(
        buckets.filter("before < rest AND rest <= before + words").select(
            "source", "slice", "before", "rest"
        )
    )
    candidates = lookup_join(
        keyed, cutoff_buckets, ["source", "slice"], "inner", match_nulls=True
    )
    key_totals = candidates.groupBy("source", "key", "before", "rest").agg(
        F.sum("size").alias("words")
    )
    cumulative_words = col("before") + F.sum("words").over(
        Window.partitionBy("source").orderBy("key")
    )
    flagged = key_totals.withColumn(
        "fits", cumulative_words - col("words") / 2 <= col("rest")
    )
    min_rejected_key = F.min(when(~col("fits"), col("key")))
    # The cutoff is the first key that does not fit (exclusive) or, if all fit, the bucket's last key (inclusive).
    cutoff = struct(
        coalesce(min_rejected_key, F.max("key")).alias("key"),
        min_rejected_key.isNull().alias("taken"),
    )
    return flagged.groupBy("source").agg(cutoff.alias("cutoff"))


def plan_mixture(
    doc_metrics: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Return each source's ``source_size``, ``target``, full ``epochs`` and partial-epoch ``cutoff``."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    budgets = targets.withColumn("epochs", epochs).withColumn(
        "rest", col("target") - col("epochs") * col("source_size")
    )
    plan = lookup_join(
        budgets,
        _compute_cutoffs(doc_metrics, budgets, seed),
        "source",
        match_nulls=True,
    )
    return as_table(plan.select("source", "source_size", "target", "epochs", "cutoff"))


def apply_mixture(doc_metrics: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times each row is sampled.

    Documents are never split, so a source misses its target by at most half a document. Rows with
    the same id and quality share a key and are sampled together. A null size is treated as 0, and a
    quality that is null or below 0.01 as 0.01. Rows whose source is not in the plan get 0 copies.
    """
    plan_col_name = unique_column_name(doc_metrics, "plan")
    packed_plan = plan.select(
        "source",
        struct("source_size", "target", "epochs", "cutoff").alias(plan_col_name),
    )
    joined = lookup_join(doc_metrics, packed_plan, "source", match_nulls=True)
    source_plan = col(plan_col_name)
    key = sampling_key(seed)
    cutoff = source_plan["cutoff"]
    has_extra_copy = (key < cutoff["key"]) | ((key == cutoff["key"]) & cutoff["taken"])
    copies = coalesce(source_plan["epochs"], lit(0)) + coalesce(
        has_extra_copy, lit(False)
    ).cast("int")
    columns = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": copies,
    }
    return joined.withColumns(columns).drop(plan_col_name)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    scale: float,
    max_epochs: float,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized document metrics and the mixture plan for named or repeating weights.

    Null and empty texts have size 0, and duplicate rows are each counted. Empty input gives an
    empty plan.
    """
    doc_metrics = as_table(
        measure_documents(docs).select("doc_id", "source", "size", "quality")
    )
    assign_weights = (
        named_weights if isinstance(weights, Mapping) else repeating_weights
    )
    sources = assign_weights(as_table(compute_source_sizes(doc_metrics)), weights)
    return doc_metrics, plan_mixture(
        doc_metrics, compute_source_targets(sources, scale, max_epochs), seed
    )


def resample_documents(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row of ``docs`` as many times as the plan samples it, with its original columns."""
    row_col_name = unique_column_name(docs, "row")
    packed_docs = docs.select(
        "doc_id", "source", "text", struct("*").alias(row_col_name)
    )
    with_copies = apply_mixture(measure_documents(packed_docs), plan, seed)
    return with_copies.select(
        inline(array_repeat(row_col_name, col("copies").cast("int")))
    )
