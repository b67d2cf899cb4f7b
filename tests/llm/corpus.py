"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_TYPES = dict(
    doc_id="bigint", text="string", lang="string", source="string", n_chars="bigint"
)
LABEL_TYPES = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "fingerprint score size key count x _fields _found _place _owner _row _score".split()
CONFLICTING_COLUMNS += ["meta.url", "_lookup__owner"]

_SYLLABLES = "ba ke di lo mu na re si to vu ña çe or an el".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts with the same seed share a prefix."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 12))
        sentence = " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "tie tie tie tie tie tie",
    "tie tie tie tie tie tie",
    "ÉCLAIR Éclair éclair   İstanbul ß\x00nul \x1c\x85 end 　",
    "日本語のテキスト。空白はありません。🙂🙂 👩‍👩‍👧",
    "it's   they'll've  \n\n  <|endoftext|> 12345 #*$%&|<> ",
    "a" * 5_000 + ":" * 200_000,
    generate_text(99, 30_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    sources = ["web", "books", None]
    return [
        (
            doc_id,
            text,
            None if doc_id % 7 == 6 else "xx",
            sources[doc_id % 3],
            None if text is None else len(text),
        )
        for doc_id, text in enumerate(texts)
    ]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCUMENT_TYPES, make_document_rows(texts))


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build the edge-case documents, plus a duplicate row, an all-null row and conflicting columns."""
    rows = make_document_rows(EDGE_CASE_TEXTS)
    docs = make_df(
        spark, DOCUMENT_TYPES, [*rows, rows[5], (None,) * len(DOCUMENT_TYPES)]
    )
    return docs.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_input_columns_preserved(result_df: DataFrame, *replaced_cols: str) -> None:
    preserved_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in replaced_cols
    ]
    assert len(result_df.columns) == len(set(result_df.columns))
    assert [
        tuple(row) for row in result_df.select(*preserved_cols).distinct().collect()
    ] == [("own",) * len(preserved_cols)]


def generate_labelled_corpus(num_docs: int = 600) -> tuple[list[str], list[tuple]]:
    """Generate texts and their (doc_id, quality, toxic) labels. The toxic terms are invented words."""
    rng, texts, labels = random.Random(1), [], []
    corruptions = [
        lambda words: [f"{word}###" for word in words],
        lambda words: [f"{word.upper()}!!" for word in words],
        lambda words: [word for word in words[::12] for _ in range(12)],
    ]
    for doc_id in range(num_docs):
        words = generate_text(doc_id, rng.randint(60, 300)).split(" ")
        is_high_quality = rng.random() > 0.2
        is_toxic = rng.random() < 0.2
        words = words if is_high_quality else rng.choice(corruptions)(words)
        passage_start = rng.randrange(len(words))
        for _ in range(4 if is_toxic else 0):
            position = passage_start + rng.randint(0, 10)
            words.insert(
                position,
                rng.choice(["grobnik", "Zarfhead,", f"plonk{rng.choice(_SYLLABLES)}"]),
            )
        texts.append(" ".join(words))
        labels.append((doc_id, int(is_high_quality), int(is_toxic)))
    return texts, labels
