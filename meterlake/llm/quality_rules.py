"""Rule-based quality filtering as a short-circuit cascade of native Spark expressions.

Each rule's cost and selectivity are profiled on a sample. Rules then run in descending order of
rejections per second, and evaluation stops at the first rule that rejects a document. The order
affects the runtime and which rule is reported, but never whether a document is rejected.
"""

import timeit
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from meterlake.llm.columns import (
    count_chars,
    bind_once,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from meterlake.sources.scratch import as_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_MIN_SECONDS = 1e-3
_TIMING_RUNS = 2


def non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN))


def count_duplicates(values: Column) -> Column:
    """How many elements of an array equal an earlier one."""
    return bind_once(values, lambda arr: size(arr) - size(array_distinct(arr))).cast(
        "bigint"
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs at least twice in the text.

    Trigrams are sorted by their 64-bit hash so that duplicates are adjacent.
    """

    def build_trigrams(tokens: Column) -> Column:
        def hash_trigram(word: Column, idx: Column) -> Column:
            return struct(
                xxhash64(word, tokens[idx + 1], tokens[idx + 2]).alias("hash"),
                idx.alias("at"),
            )

        return transform(
            F.slice(tokens, 1, greatest(size(tokens) - 2, lit(0))), hash_trigram
        )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, idx: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_trigrams, idx + offset)["hash"] for offset in (-1, 1)
            )
            return (trigram["hash"] == prev_hash) | (trigram["hash"] == next_hash)

        positions = transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda x: sequence(x["at"], x["at"] + 2),
        )
        return size(array_distinct(flatten(positions)))

    return bind_once(
        sort_array(bind_once(words, build_trigrams)), count_covered_words
    ).cast("bigint")


@dataclass(frozen=True)
class Measures:
    """Text metrics used by the quality rules. Each is 0 for null or empty text."""

    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of_text(cls, words: Column | None = None) -> "Measures":
        """Build the metrics as expressions, so each is evaluated only for rows that reach its rule."""
        text = text_or_empty()
        words = split_words(text) if words is None else words
        return cls(
            n_words=size(words).cast("bigint"),
            word_chars=length(array_join(words, "")).cast("bigint"),
            n_symbols=count_chars(text, r"#*$%&|<>"),
            n_dup_lines=count_duplicates(non_blank_lines(text)),
            n_repeat_words=count_repeated_words(words),
        )

    @classmethod
    def of_columns(cls) -> "Measures":
        """Reference the metric columns added by ``with_quality_metrics``."""
        return cls(*(col(field.name) for field in fields(cls)))


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add a column for each metric. Metrics are computed per row, without a shuffle."""

    def build_metrics_struct(words: Column) -> Column:
        return struct(
            *(
                value.alias(name)
                for name, value in vars(Measures.of_text(words)).items()
            )
        )

    return with_struct_fields(
        docs, bind_once(split_words(text_or_empty()), build_metrics_struct)
    )


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a document when true. A null result does not reject."""

    name: str
    rejects: Column


def base_rules(metrics: Measures) -> list[Rule]:
    """Return rules that reject documents that are too short for training or mostly repetitive."""
    return [
        Rule("too_short", metrics.n_words < MIN_WORDS),
        Rule(
            "repetitive",
            100 * metrics.n_repeat_words > MAX_REPEATED_PERCENT * metrics.n_words,
        ),
    ]


def style_rules(metrics: Measures) -> list[Rule]:
    """Return rules that reject non-prose: menus, markup, all caps, numeric tables, teasers and lorem ipsum."""
    text = text_or_empty()
    n_lines = size(non_blank_lines(text))
    mean_word_length = try_divide(metrics.word_chars, metrics.n_words)
    n_ellipsis_lines = regexp_count(text, lit(r"(?m)(\.\.\.|…)[ \t]*$"))
    has_ellipsis = text.contains("...") | text.contains("…")
    return [
        Rule("symbols", 40 * metrics.n_symbols > metrics.word_chars),
        Rule("word_length", ~mean_word_length.between(2, 15)),
        Rule(
            "repeated_lines",
            when(metrics.n_dup_lines > 0, 2 * metrics.n_dup_lines > n_lines),
        ),
        Rule("shouting", 2 * count_chars(text, "A-Z") > metrics.word_chars),
        Rule("digits", 3 * count_chars(text, "0-9") > metrics.word_chars),
        Rule(
            "teasers",
            when(has_ellipsis, 3 * n_ellipsis_lines > greatest(n_lines, lit(6))),
        ),
        Rule("filler", text.contains("orem ipsum dolor")),
    ]


def default_rules(metrics: Measures) -> list[Rule]:
    return [*base_rules(metrics), *style_rules(metrics)]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its measured cost and the fraction of the sample that it is the first to reject."""

    rule: Rule
    seconds: float
    selectivity: float


def _time_condition(sample_df: DataFrame, condition: Column) -> float:
    """Return the fastest of several timed runs, since the first includes compiling the condition."""
    writer = sample_df.select(condition).write.format("noop").mode("overwrite")
    return min(timeit.repeat(writer.save, repeat=_TIMING_RUNS, number=1))


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], outcome_counts: dict[tuple, int]
) -> list[CascadeStep]:
    """Order rules greedily by the number of remaining rows they reject per unit of cost.

    ``outcome_counts`` maps each tuple of per-rule results to its row count in the sample, so that
    two rules that reject the same documents are not both ranked early.
    """
    total = max(1, sum(outcome_counts.values()))
    remaining = list(range(len(rules)))
    steps = []
    while remaining:
        rejected = {
            i: sum(count for outcome, count in outcome_counts.items() if outcome[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (rejected[i] / costs[i], -costs[i]))
        steps.append(CascadeStep(rules[best], costs[best], rejected[best] / total))
        outcome_counts = {
            outcome: count
            for outcome, count in outcome_counts.items()
            if not outcome[best]
        }
        remaining.remove(best)
    return steps


def sample_documents(docs: DataFrame, sample_size: int = 2_000) -> DataFrame:
    """Sample about ``sample_size`` documents uniformly for cascade planning."""
    return docs.sample(min(1.0, sample_size / max(1, docs.count())), seed=0).hint(
        "rebalance"
    )


def plan_cascade(sample_df: DataFrame, rules: Sequence[Rule]) -> list[CascadeStep]:
    """Order ``rules`` by their cost and selectivity on a sample of the documents."""
    sample_df = as_table(sample_df)
    predicates = [coalesce(rule.rejects, lit(False)) for rule in rules]
    outcome_counts = (
        sample_df.groupBy(array(*predicates).alias("verdicts")).count().collect()
    )
    scan_seconds = _time_condition(sample_df, octet_length("text"))
    costs = [
        max(_time_condition(sample_df, predicate) - scan_seconds, _MIN_SECONDS)
        for predicate in predicates
    ]
    return order_rules(rules, costs, {tuple(row[0]): row[1] for row in outcome_counts})


def first_rejection(steps: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule that rejects a row, or null. Later rules are not evaluated."""
    rejections = (when(step.rule.rejects, step.rule.name) for step in steps)
    return coalesce(*rejections, lit(None).cast("string"))


def _add_rejection_columns(docs: DataFrame, steps: Sequence[CascadeStep]) -> DataFrame:
    flagged_df = docs.withColumn("rejected_by", first_rejection(steps))
    return flagged_df.withColumn("kept", col("rejected_by").isNull())


def apply_rules(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``rejected_by`` and ``kept`` columns, using the base and style rules by default.

    Rows are evaluated independently, so duplicates get the same result and empty input yields empty
    output. Null or empty text is rejected as too short.
    """
    rules = default_rules(Measures.of_text()) if rules is None else rules
    return _add_rejection_columns(docs, plan_cascade(sample_documents(docs), rules))


def measure_and_apply_rules(docs: DataFrame) -> DataFrame:
    """Apply the default rules as in ``apply_rules``, and also add all metric columns for every row.

    Rules are ordered by their cost on the raw text, then evaluated against the precomputed metrics.
    """
    steps = plan_cascade(sample_documents(docs), default_rules(Measures.of_text()))
    column_rules = {rule.name: rule for rule in default_rules(Measures.of_columns())}
    return _add_rejection_columns(
        with_quality_metrics(docs),
        [replace(step, rule=column_rules[step.rule.name]) for step in steps],
    )
