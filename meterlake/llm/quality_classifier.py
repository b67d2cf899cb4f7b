"""Document quality classifier trained with co-training (Blum and Mitchell, 1998).

The content view uses character distributions, repetition, and word and trigram frequencies in
high-quality text. The metadata view uses only source, language, size, layout and compression ratio.
In each round, both classifiers score all unlabelled documents and each is refitted with the other's
high-confidence pseudo-labels. Their logits are then calibrated and combined using out-of-fold
predictions on the labelled rows.
"""

import logging
import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    inline,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from meterlake.llm.batches import Texts, apply_text_udf, sorted_distinct
from meterlake.llm.columns import (
    bounded_sample,
    count_chars,
    sample_labels,
    column_or_null,
    deterministic_uniform,
)
from meterlake.llm.logistic import LinearModel, fit_logistic
from meterlake.llm.wording import Wording, randomize_letters
from meterlake.sources.scratch import as_table

log = logging.getLogger(__name__)

VIEWS = ("content", "metadata")

# ASCII byte classes whose frequencies are used as features. All other bytes form one extra class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\v\f\r",
    b".,;:'\"()-",
    b"!?",
    b"|<>[]{}/\\_=",
    b"#*$%&@+~^`",
)
_BYTE_CLASS_LOOKUP = np.full(256, len(_BYTE_CLASSES))
for _number, _kind in enumerate(_BYTE_CLASSES):
    _BYTE_CLASS_LOOKUP[list(_kind)] = _number
_IS_WORD_BYTE = _BYTE_CLASS_LOOKUP != _BYTE_CLASS_LOOKUP[ord(" ")]
_CATEGORY_HASH_BUCKETS = 16
_FEATURE_DIMS = {
    "content": len(_BYTE_CLASSES) + 1 + 7 + 2,
    "metadata": 6 + 2 * _CATEGORY_HASH_BUCKETS,
}
_NUM_FOLDS = 4
# Added to byte and word count denominators so that very short texts do not produce extreme ratios.
_SMOOTHING = 8
_L2_PENALTY = 0.02
# Fraction of Latin-script positive examples that are corrupted and added as synthetic negatives.
_CORRUPTION_RATE = 0.1


def _extract_content_features(texts: Texts) -> np.ndarray:
    """Return square-rooted frequencies of each byte class and of repeated, short and long words."""
    n_texts = len(texts)
    n_bytes = np.diff(texts.offsets)
    byte_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    )
    class_counts = np.array(
        [np.bincount(_BYTE_CLASS_LOOKUP, counts) for counts in byte_counts]
    )
    words = texts.words(_IS_WORD_BYTE)
    text_ids = words.owners
    lengths = words.ends - words.starts
    vocab_size = max(1, len(words.distinct))
    n_words = np.diff(words.offsets)
    same_text = text_ids[1:] == text_ids[:-1]
    word_keys = text_ids * vocab_size + words.codes

    def count_per_text(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=n_texts)

    bigram_keys = sorted_distinct(
        (word_keys[:-1] * vocab_size + words.codes[1:])[same_text]
    )
    word_stats = [
        n_words - count_per_text(sorted_distinct(word_keys) // vocab_size),
        count_per_text(text_ids[1:][same_text])
        - count_per_text(bigram_keys // vocab_size**2),
        count_per_text(text_ids[1:][word_keys[1:] == word_keys[:-1]]),
        count_per_text(text_ids[1:][same_text & (words.codes[1:] != words.codes[:-1])]),
        count_per_text(text_ids[lengths == 1]),
        count_per_text(text_ids[(lengths > 1) & (lengths < 5)]),
        count_per_text(text_ids[lengths > 20]),
    ]
    ratios = [
        class_counts / (n_bytes + _SMOOTHING)[:, None],
        np.transpose(word_stats) / (n_words + _SMOOTHING)[:, None],
    ]
    return np.sqrt(np.hstack(ratios))


def _extract_size_features(texts: Texts) -> np.ndarray:
    """Return size, line width and compression ratio features, log-scaled for a linear model."""
    compress = zstandard.ZstdCompressor(level=1).compress
    size, lines, compressed_size = np.log1p(
        [(len(t), t.count(b"\n"), len(compress(t))) for t in texts]
    ).T
    size, width, ratio = size / 10, (size - lines) / 5, compressed_size - size
    return np.column_stack([size, size**2, width, width**2, ratio, ratio * size])


def _extract_text_features(texts: Texts, wording: Wording) -> pa.Array:
    def to_list_array(values: np.ndarray) -> pa.Array:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(offsets, values.astype(np.float32).ravel())

    content = np.hstack(
        [_extract_content_features(texts), wording.strangeness(texts, _SMOOTHING)]
    )
    return pa.StructArray.from_arrays(
        [to_list_array(content), to_list_array(_extract_size_features(texts))], VIEWS
    )


def _build_feature_struct(
    docs: DataFrame, wording: Broadcast, garble: bool = False
) -> Column:
    """Build a struct of both views' features. Source and language are encoded by feature hashing."""

    # Corrupt the text in this UDF: a separate step would double the Python workers per executor.
    def featurize_batch(texts: Texts) -> pa.Array:
        return _extract_text_features(
            randomize_letters(texts) if garble else texts, wording.value
        )

    def hash_encode(name: str) -> Column:
        bucket = pmod(
            xxhash64(column_or_null(docs, name)), lit(_CATEGORY_HASH_BUCKETS)
        ).cast("int")
        zero = lit(0.0).cast("float")
        return array_insert(
            array_repeat(zero, _CATEGORY_HASH_BUCKETS - 1),
            bucket + 1,
            lit(0.1).cast("float"),
        )

    schema = "content array<float>, metadata array<float>"
    features = apply_text_udf(featurize_batch, schema, col("text"), 1 << 20)
    metadata = concat(features["metadata"], hash_encode("source"), hash_encode("lang"))
    return struct(features["content"].alias("content"), metadata.alias("metadata"))


def _to_feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    return (
        table[view]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, _FEATURE_DIMS[view])
    )


@dataclass(frozen=True)
class QualityModel:
    """The two views' classifiers, the model that combines them, and each round's pseudo-label counts."""

    wording: Broadcast
    views: dict[str, LinearModel]
    combiner: LinearModel
    exchanged: list[dict[str, int]]

    def chance(self, docs: DataFrame) -> Column:
        """Return the probability that each row of ``docs`` is high quality, using only that row.

        Null text is scored as empty; a null or missing ``source`` or ``lang`` is treated as a regular
        category. Text in a language absent from the positive examples is scored as gibberish.
        """
        features = _build_feature_struct(docs, self.wording)
        logits = array(
            *(self.views[view].logit_column(features[view]) for view in VIEWS)
        )
        return 1 / (1 + exp(-self.combiner.logit_column(logits)))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the predicted probability as ``quality_score`` and a ``kept`` flag, without a shuffle."""
        scored_df = docs.withColumn("quality_score", self.chance(docs))
        return scored_df.withColumn("kept", col("quality_score") >= threshold)


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    models: dict[str, LinearModel],
    confidence: float,
    quotas: list[float],
    seed: int,
) -> pa.Table:
    """Sample about ``quotas[label]`` rows per ``teacher`` view from all its high-confidence predictions."""
    logit_threshold = float(np.log(confidence / (1 - confidence)))
    predictions = (
        struct(lit(view).alias("teacher"), model.logit_column(col(view)).alias("logit"))
        for view, model in models.items()
    )
    label = (col("logit") > 0).cast("int").alias("label")
    scored_df = unlabelled_df.select("doc_id", *VIEWS, inline(array(*predictions)))
    confident_df = scored_df.filter(F.abs("logit") >= logit_threshold).select(
        "doc_id", *VIEWS, "teacher", label
    )
    fractions = [
        when(
            (col("teacher") == teacher) & (col("label") == pseudo_label),
            quotas[pseudo_label] / count,
        )
        for teacher, pseudo_label, count in confident_df.groupBy("teacher", "label")
        .count()
        .collect()
    ]
    sample_key = deterministic_uniform(lit(seed), "doc_id", "teacher")
    sampled_df = confident_df.filter(sample_key < coalesce(*fractions, lit(0.0)))
    return (
        sampled_df.orderBy(sample_key)
        .limit(2 * len(VIEWS) * math.ceil(sum(quotas)))
        .toArrow()
    )


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: list[pa.Table]
) -> LinearModel:
    """Fit one view's classifier on the labelled rows and, at half weight, the other view's pseudo-labels."""
    tables = [
        labelled,
        *(table.filter(pc.field("teacher") != view) for table in pseudo_labelled),
    ]
    features = np.vstack([_to_feature_matrix(table, view) for table in tables])
    labels = np.concatenate([table["label"].to_numpy() for table in tables])
    return fit_logistic(
        features,
        labels,
        np.where(np.arange(len(labels)) < len(labelled), 1, 0.5),
        _L2_PENALTY,
    )


def _calibrate(labelled: pa.Table, pseudo_labelled: list[pa.Table]) -> LinearModel:
    """Fit the combiner on each view's out-of-fold logits for the labelled rows."""
    folds = np.arange(len(labelled)) % _NUM_FOLDS
    oof_logits = np.zeros((len(labelled), len(VIEWS)))
    for fold, (view_idx, view) in product(range(_NUM_FOLDS), enumerate(VIEWS)):
        model = _fit_view(view, labelled.filter(folds != fold), pseudo_labelled)
        oof_logits[folds == fold, view_idx] = model.logits(
            _to_feature_matrix(labelled, view)[folds == fold]
        )
    return fit_logistic(oof_logits, labelled["label"].to_numpy())


def _featurize_documents(
    docs: DataFrame, wording: Broadcast, *keep_cols: str, garble: bool = False
) -> DataFrame:
    return docs.select(
        *keep_cols, _build_feature_struct(docs, wording, garble).alias("views")
    ).select(*keep_cols, "views.*")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rounds: int = 3,
    confidence: float = 0.97,
    max_labelled: int = 20_000,
    pseudo_labels_per_round: int = 2_000,
) -> QualityModel:
    """Co-train a quality model on ``docs`` and the binary ``quality`` column of ``labels``.

    The classifiers are fitted on a sample of at most ``max_labelled`` labelled rows. In each round,
    each view adds about ``pseudo_labels_per_round`` pseudo-labels for the other, capped at roughly the
    number of labels and matching their class distribution. Labels rarely include prose-like gibberish,
    so corrupted copies of some positive examples are added as negatives.

    Labelled rows are deduplicated. If there are no labels or no documents, every score is 0.5 and
    all rows are kept.
    """
    label_sample_df = broadcast(
        as_table(sample_labels(labels, "quality", max_labelled))
    )
    docs = docs.select(
        "doc_id",
        "text",
        *(column_or_null(docs, name).alias(name) for name in ("source", "lang")),
    )
    examples_df = as_table(docs.join(label_sample_df, "doc_id").distinct())
    positives_df = examples_df.filter("label = 1")
    wording = docs.sparkSession.sparkContext.broadcast(Wording.of(positives_df))
    is_latin = 2 * count_chars(col("text"), "a-z") > length("text")
    to_corrupt_df = positives_df.filter(
        (deterministic_uniform("text") < _CORRUPTION_RATE) & is_latin
    )
    corrupted_df = _featurize_documents(
        to_corrupt_df.withColumn("label", lit(0)),
        wording,
        "doc_id",
        "label",
        garble=True,
    )
    labelled = as_table(
        _featurize_documents(examples_df, wording, "doc_id", "label").union(
            corrupted_df
        )
    )
    labelled = bounded_sample(labelled, max_labelled, "doc_id", *VIEWS).toArrow()
    unlabelled_df = as_table(
        _featurize_documents(
            docs.join(label_sample_df, "doc_id", "left_anti"), wording, "doc_id"
        )
    )
    class_counts = np.bincount(labelled["label"].to_numpy(), minlength=2)
    quotas = (
        class_counts * min(1.0, pseudo_labels_per_round / max(1, len(labelled)))
    ).tolist()
    pseudo_labelled, pseudo_label_counts = [], []
    models = {view: _fit_view(view, labelled, pseudo_labelled) for view in VIEWS}
    for seed in range(rounds):
        pseudo_labelled.append(
            _select_pseudo_labels(unlabelled_df, models, confidence, quotas, seed)
        )
        models = {view: _fit_view(view, labelled, pseudo_labelled) for view in VIEWS}
        pseudo_label_counts.append(
            {
                view: pseudo_labelled[-1]["teacher"].to_pylist().count(view)
                for view in VIEWS
            }
        )
        log.info(
            "Co-training round %d: pseudo-labels given %s",
            seed + 1,
            pseudo_label_counts[-1],
        )
    return QualityModel(
        wording, models, _calibrate(labelled, pseudo_labelled), pseudo_label_counts
    )
