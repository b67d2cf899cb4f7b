import random
from collections import Counter

from pyspark.sql.functions import col, expr

from meterlake.llm import quality_rules
from meterlake.llm.quality_rules import Rule, CascadeStep
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan


def reference_quality_metrics(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "ab", "é#", " ", " ", " ", "\n", "\r\n", "\t", "\x85"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)),
    ]
    metrics_df = quality_rules.with_quality_metrics(
        make_documents_df(spark, texts)
    ).drop("text", "lang", "source", "n_chars")
    assert_rows_equal(
        metrics_df,
        [
            (doc_id, *reference_quality_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_rejects_low_quality_text_and_keeps_prose(spark):
    words = generate_text(0, 200).split()
    bad_texts = [
        generate_text(1, 49),
        "buy now and " * 40,
        " | ".join(words),
        " ".join(words).upper(),
        " ".join(word * 9 for word in words),
        " ".join(str(n * 7919) for n in range(200)),
        "...\n".join(words),
        f"Lorem ipsum dolor sit amet. {generate_text(2, 90)}",
    ]
    result_df = quality_rules.apply_rules(
        make_documents_df(
            spark, [*bad_texts, *(generate_text(n, 50 + n) for n in range(40))]
        )
    )
    assert_rows_equal(
        result_df.select("doc_id", "kept"),
        [(n, n >= len(bad_texts)) for n in range(len(bad_texts) + 40)],
    )
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Exchange")
    )


def test_orders_rules_by_marginal_rejections_per_second():
    rules = [Rule(name, None) for name in ("dear", "cheap", "twin", "rare")]
    outcome_counts = {
        (1, 1, 1, 0): 40,
        (1, 0, 0, 0): 20,
        (0, 0, 0, 1): 5,
        (0, 0, 0, 0): 35,
    }
    steps = quality_rules.order_rules(rules, [10.0, 1.0, 1.1, 1.0], outcome_counts)
    assert [step.rule.name for step in steps] == ["cheap", "rare", "dear", "twin"]
    assert [step.selectivity for step in steps] == [0.4, 0.05, 0.2, 0]


def test_profiling_orders_slow_rule_after_fast_rule(spark):
    docs_df = make_documents_df(spark, [generate_text(0, 50)] * 400)
    is_odd_id = col("doc_id") % 2 == 1
    expensive_expr = expr(
        "aggregate(sequence(0, n_chars * 400), 0L, (total, n) -> total + n)"
    )
    steps = quality_rules.plan_cascade(
        docs_df,
        [Rule("slow", (expensive_expr > 0) & is_odd_id), Rule("quick", is_odd_id)],
    )
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("quick", 0.5),
        ("slow", 0.0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("first", col("id") >= 0),
        Rule("explosive", expr("assert_true(id < 0) IS NULL")),
    ]
    cascade = quality_rules.first_rejection(
        [CascadeStep(rule, 1.0, 0.0) for rule in rules]
    )
    assert_rows_equal(spark.range(2).select(cascade), [("first",)] * 2)


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = quality_rules.apply_rules(make_edge_case_documents_df(spark))
    assert result_df.count() == 14 and [
        row.doc_id for row in result_df.filter("kept").collect()
    ] == [11]
    assert_input_columns_preserved(quality_rules.with_quality_metrics(result_df))
    assert quality_rules.apply_rules(make_documents_df(spark, [])).collect() == []
