"""Detect toxic passages as maximal-scoring segments of a text's words.

Each word is scored by its log-odds in toxic versus clean documents, smoothed with a Dirichlet prior
(Monroe, Colaresi and Quinn, 2008); words without evidence score slightly below zero. One linear scan
finds every maximal segment (Ruzzo and Tompa, 1999). In clean text of n words, the expected number of
segments scoring at least s is about K n exp(-lambda s) (Karlin and Altschul, 1990). This distribution,
fitted on clean documents, gives each passage a p-value. The summed surprisal determines the text's score.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log,
    make_valid_utf8,
    pmod,
    sqrt,
    xxhash64,
)

from meterlake.llm.batches import (
    Texts,
    Words,
    apply_text_udf,
    distribute_package,
    sorted_distinct,
)
from meterlake.llm.columns import sample_labels, text_or_empty, with_struct_fields
from meterlake.llm.logistic import LinearModel, fit_logistic, sigmoid
from meterlake.schema import to_ddl
from meterlake.sources.scratch import as_table

# Score both the full word and its prefixes, so that unseen inflections of a toxic word still match.
_STEM_LENGTHS = (4, 5, 6, 7, 8, None)
_IS_WORD_BYTE = np.array([bytes([byte]).isalnum() for byte in range(256)])
_WORD_CHAR = r"[\pL\pM\pN]"
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT = (
    r"^[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_SLICE_BYTES = 2 << 20
_NEUTRAL_SCORE = -0.05
_PRIOR_COUNT = 4.0
# Number of standard errors subtracted from the log-odds to get a lower confidence bound.
_STANDARD_ERRORS = 3.0
# Candidate thresholds at or below which a score is neutral. With many labels, weak stems are mostly noise.
_SCORE_FLOORS = (0.0, 0.5, 1.5, 2.5)
_NUM_FOLDS = 4
_COUNT_COLUMNS = [
    f"{kind}{fold}" for fold in range(_NUM_FOLDS) for kind in ("clean", "toxic")
]
_OUT_OF_FOLD_SCHEMA = {
    "floor": "double",
    "label": "int",
    "n_words": "bigint",
    "scores": "array<double>",
}
_PASSAGE_SCHEMA = {
    "start": "bigint",
    "end": "bigint",
    "score": "double",
    "p_value": "double",
}
_RESULT_SCHEMA = f"score double, passages array<struct<{to_ddl(_PASSAGE_SCHEMA)}>>"

Segment = tuple[int, int, float]


def maximal_segments(
    positions: Sequence[int], scores: Sequence[float], gap_score: float
) -> list[Segment]:
    """Return the first position, last position and score of every maximal segment, in linear time.

    ``scores`` holds the positive scores at ``positions``; every other position scores ``gap_score``.
    """
    stack = []
    total = 0.0
    previous = positions[0] - 1 if positions else 0
    for position, score in zip(positions, scores, strict=True):
        low = total + gap_score * (position - previous - 1)
        first, total, previous = position, low + score, position
        while True:
            # Each segment links to the nearest earlier one with a lower starting sum, to skip those between.
            link = len(stack) - 1
            while link >= 0 and stack[link][2] >= low:
                link = stack[link][4]
            if link < 0 or stack[link][3] >= total:
                break
            first, _, low, _, _ = stack[link]
            del stack[link:]
        stack.append((first, position, low, total, link))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def split_words(texts: Texts) -> Words:
    """Tokenize texts into runs of letters and digits in any script.

    Scripts written without spaces are tokenized into overlapping character bigrams.
    """
    in_word = _IS_WORD_BYTE[texts.data]
    is_start = texts.first_bytes()
    unspaced = np.zeros(len(in_word) + 1, bool)
    non_ascii = np.flatnonzero(texts.data > 0x7F)
    is_lead = texts.data[non_ascii] >= 0xC0
    characters = pc.dictionary_encode(
        Texts(texts.data[non_ascii], np.array([0, len(non_ascii)])).cut(is_lead)[0]
    )
    codes = characters.indices.to_numpy()[np.cumsum(is_lead) - 1]
    matches = (
        pc.match_substring_regex(characters.dictionary, regex)
        for regex in (_WORD_CHAR, _UNSPACED_SCRIPT)
    )
    is_letter, is_unspaced = (np.asarray(match)[codes] for match in matches)
    in_word[non_ascii], unspaced[non_ascii] = is_letter, is_letter & is_unspaced
    is_start[1:] |= (in_word[1:] != in_word[:-1]) | (unspaced[1:-1] != unspaced[:-2])
    is_start[non_ascii[is_lead & is_unspaced]] = True

    tokens = texts.cut(is_start)[0]
    bounds = np.append(np.flatnonzero(is_start), len(in_word))
    word_indices = np.flatnonzero(in_word[bounds[:-1]])
    words = tokens.take(word_indices)
    starts = bounds[word_indices]
    ends = bounds[word_indices + 1]
    is_bigram = unspaced[starts] & unspaced[ends]
    if is_bigram.any():
        is_bigram &= ~np.isin(ends, texts.offsets)
        next_chars = tokens.take(pa.array(word_indices + is_bigram, mask=~is_bigram))
        sep = pa.scalar("", words.type)
        words = pc.binary_join_element_wise(
            words, next_chars, sep, null_handling="skip"
        )
        ends = bounds[word_indices + 1 + is_bigram]
    encoded = pc.dictionary_encode(words)
    offsets = np.searchsorted(starts, texts.offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), starts, ends, offsets)


def _extract_stems(words: Words) -> pa.Array:
    """Return the stems of the distinct words, one block per stem length. A space marks the end of a word."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(words.distinct).cast(pa.string()), "", " "
    )
    stems = [
        pc.utf8_slice_codeunits(terminated, 0, length) if length else terminated
        for length in _STEM_LENGTHS
    ]
    is_unspaced = pc.match_substring_regex(terminated, _UNSPACED_SCRIPT)
    stems[0] = pc.if_else(
        is_unspaced, pc.utf8_slice_codeunits(terminated, 0, 1), stems[0]
    )
    return pa.concat_arrays(stems)


def _count_stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words with each stem by fold and class, yielding one batch per slice of texts.

    Words are deduplicated per document, so repeats add no evidence but different inflections do.
    """
    for batch in batches:
        column_ids = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        for texts in Texts.of(batch["text"]).slices(_SLICE_BYTES):
            slice_columns = column_ids[: len(texts)]
            column_ids = column_ids[len(texts) :]
            words = split_words(texts)
            if not (n_vocab := len(words.distinct)):
                continue
            text_indices, codes = np.divmod(
                sorted_distinct(words.owners * n_vocab + words.codes), n_vocab
            )
            freqs = np.bincount(
                slice_columns[text_indices] * n_vocab + codes,
                minlength=len(_COUNT_COLUMNS) * n_vocab,
            )
            stems = pc.dictionary_encode(_extract_stems(words))
            stem_ids = stems.indices.to_numpy().reshape(-1, n_vocab)
            # A short word has the same stem at several lengths; count it only once.
            length, word = np.nonzero(np.diff(stem_ids, axis=0, prepend=-1))
            counts = [
                np.bincount(stem_ids[length, word], row[word])
                for row in freqs.reshape(-1, n_vocab)
            ]
            yield pa.record_batch(
                [stems.dictionary, *np.int64(counts)], ["stem", *_COUNT_COLUMNS]
            )


@dataclass(frozen=True)
class Lexicon:
    """Stems that indicate toxicity, with their scores."""

    stems: pa.Array
    scores: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Return each word's highest stem score, or 0 if no stem matches."""
        indices = (
            pc.index_in(_extract_stems(words), value_set=self.stems)
            .fill_null(len(self.stems))
            .to_numpy()
        )
        return (
            np.append(self.scores, 0.0)[indices]
            .reshape(len(_STEM_LENGTHS), -1)
            .max(axis=0)[words.codes]
        )


def _find_segments(
    words: Words, scores: np.ndarray, floor: float
) -> list[list[Segment]]:
    """Return each text's maximal segments as indices into ``words``. Scores up to ``floor`` are neutral."""
    positions = np.flatnonzero(scores > floor)
    bounds = np.searchsorted(positions, words.offsets).tolist()
    positions, scores = positions.tolist(), scores[positions].tolist()
    return [
        maximal_segments(positions[a:b], scores[a:b], _NEUTRAL_SCORE)
        for a, b in pairwise(bounds)
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution for clean text: ``rate`` segments per word, with exponential score ``decay``."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_words: int) -> "ExtremeValueLaw":
        """Fit on the segment scores of clean texts, with a pseudocount of one in case there are none."""
        return cls(
            (len(scores) + 1) / (n_words + 1), (len(scores) + 1) / (scores.sum() + 1)
        )

    def surprise(self, scores: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        """Return the negative log probability that a clean text of ``n_words`` reaches each score."""
        log_expected = np.log(self.rate * np.maximum(n_words, 1)) - self.decay * scores
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    floor: float
    law: ExtremeValueLaw
    calibration: LinearModel

    def score(self, docs: DataFrame, significance: float = 0.01) -> DataFrame:
        """Add ``score``, the probability that a text is toxic, and its significant ``passages``.

        Each passage has ``start`` and ``end`` as zero-based code point offsets, a score and a p-value.
        Only the text is used, row by row and without a shuffle. A null or empty text gets no passages
        and the lowest score.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_texts(texts: Texts) -> pa.Array:
            return broadcast_model.value.judge(texts, significance)

        return with_struct_fields(
            docs, apply_text_udf(score_texts, _RESULT_SCHEMA, col("text"), _SLICE_BYTES)
        )

    def judge(self, texts: Texts, significance: float) -> pa.Array:
        words = split_words(texts)
        segments = _find_segments(words, self.lexicon.word_scores(words), self.floor)
        text_indices = np.repeat(np.arange(len(texts)), list(map(len, segments)))
        first_words, last_words, scores = (
            np.array([seg for segs in segments for seg in segs]).reshape(-1, 3).T
        )
        surprisal = self.law.surprise(scores, np.diff(words.offsets)[text_indices])
        probabilities = sigmoid(
            self.calibration.logits(
                _aggregate_surprisal(text_indices, surprisal, len(texts))
            )
        )

        is_significant = surprisal > -np.log(significance)
        text_indices = text_indices[is_significant]
        continuation_bytes = np.flatnonzero(texts.data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        text_starts = to_char_offsets(texts.offsets[text_indices])
        starts = (
            to_char_offsets(words.starts[first_words[is_significant].astype(int)])
            - text_starts
        )
        ends = (
            to_char_offsets(words.ends[last_words[is_significant].astype(int)])
            - text_starts
        )
        fields = [
            starts,
            ends,
            scores[is_significant],
            np.exp(-surprisal[is_significant]),
        ]
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        passages = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, list(_PASSAGE_SCHEMA))
        )
        return pa.StructArray.from_arrays(
            [probabilities, passages], ["score", "passages"]
        )


def _aggregate_surprisal(
    text_indices: np.ndarray, surprisal: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.log1p(np.bincount(text_indices, surprisal, minlength=n_texts))[:, None]


def _stem_score(
    clean: Column, toxic: Column, clean_total: int, toxic_total: int
) -> Column:
    """Return the lower confidence bound of a stem's log-odds. The prior assumes equal rates in both classes."""
    toxic_fraction = (toxic_total + 1) / (clean_total + toxic_total + 2)
    toxic = toxic + _PRIOR_COUNT * toxic_fraction
    clean = clean + _PRIOR_COUNT * (1 - toxic_fraction)
    log_odds = log(toxic / toxic_fraction) - log(clean / (1 - toxic_fraction))
    return greatest(log_odds - _STANDARD_ERRORS * sqrt(1 / toxic + 1 / clean), lit(0.0))


def _train_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by the lexicon trained on all folds."""
    partials = examples.mapInArrow(
        _count_stems,
        ", ".join(["stem string", *(f"{c} bigint" for c in _COUNT_COLUMNS)]),
    )
    counts = as_table(
        partials.groupBy("stem").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
    )
    totals = counts.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    ).first()

    def score_without_fold(held_out: int) -> Column:
        folds = [fold for fold in range(_NUM_FOLDS) if fold != held_out]
        class_columns = [
            [f"{kind}{fold}" for fold in folds] for kind in ("clean", "toxic")
        ]
        sums = (expr(" + ".join(names)) for names in class_columns)
        return _stem_score(
            *sums, *(sum(totals[name] for name in names) for names in class_columns)
        )

    scores = {
        f"without_{fold}": score_without_fold(fold) for fold in range(_NUM_FOLDS + 1)
    }
    table = (
        counts.withColumns(scores)
        .select("stem", *scores)
        .filter(greatest(*scores) > 0)
        .toArrow()
    )
    return [
        Lexicon(table["stem"].combine_chunks(), table[name].to_numpy())
        for name in scores
    ]


def _score_out_of_fold(
    batches: Iterable[pa.RecordBatch], lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    """Yield each example's segment scores at every floor, using the lexicon trained without its fold."""
    for batch in batches:
        for fold in range(_NUM_FOLDS):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            labels = fold_batch["label"]
            for texts in Texts.of(fold_batch["text"]).slices(_SLICE_BYTES):
                slice_labels = labels[: len(texts)]
                labels = labels[len(texts) :]
                words = split_words(texts)
                word_scores = lexicons[fold].word_scores(words)
                for floor in _SCORE_FLOORS:
                    scores = [
                        [seg[2] for seg in segs]
                        for segs in _find_segments(words, word_scores, floor)
                    ]
                    score_lists = pa.array(scores, pa.list_(pa.float64()))
                    columns = [
                        np.full(len(texts), floor),
                        slice_labels,
                        np.diff(words.offsets),
                        score_lists,
                    ]
                    yield pa.record_batch(columns, list(_OUT_OF_FOLD_SCHEMA))


def _calibrate(oof_scores: pa.Table) -> tuple[float, ExtremeValueLaw, LinearModel]:
    """Return the log-loss, null distribution and calibration model fitted on out-of-fold scores."""
    labels = oof_scores["label"].to_numpy()
    n_words = oof_scores["n_words"].to_numpy()
    segments = oof_scores["scores"].combine_chunks()
    text_indices = segments.value_parent_indices().to_numpy()
    scores = segments.flatten().to_numpy()
    null_dist = ExtremeValueLaw.fit(
        scores[labels[text_indices] == 0], int(n_words[labels == 0].sum())
    )
    features = _aggregate_surprisal(
        text_indices, null_dist.surprise(scores, n_words[text_indices]), len(labels)
    )
    # One synthetic clean example keeps the probabilities below 0.5 when the training set is empty.
    calibration = fit_logistic(
        np.vstack([features, [[0.0]]]), np.append(labels, 0), penalty=0.1
    )
    logits = calibration.logits(features)
    return (
        round(float((np.logaddexp(0, logits) - labels * logits).sum()), 6),
        null_dist,
        calibration,
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 30_000
) -> ToxicityModel:
    """Train on the texts of at most ``max_labelled`` documents with a 0/1 ``toxic`` value in ``labels``.

    The limit also bounds the lexicon size. Duplicate texts count once. The score floor, the
    extreme-value distribution and the probability calibration are fitted on out-of-fold segments.
    Without toxic examples nothing is flagged.
    """
    distribute_package(docs.sparkSession)
    sample = F.broadcast(sample_labels(labels, "toxic", max_labelled))
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text")).join(
        sample, "doc_id"
    )
    fold = pmod(xxhash64("text"), lit(_NUM_FOLDS)).cast("int").alias("fold")
    examples = as_table(
        texts.select("text", "label").distinct().select("text", "label", fold)
    )
    *fold_lexicons, lexicon = _train_lexicons(examples)
    broadcast = docs.sparkSession.sparkContext.broadcast(fold_lexicons)
    oof = examples.mapInArrow(
        lambda batches: _score_out_of_fold(batches, broadcast.value),
        to_ddl(_OUT_OF_FOLD_SCHEMA),
    )
    oof = oof.toArrow()
    fits = {
        floor: _calibrate(oof.filter(pc.field("floor") == floor))
        for floor in _SCORE_FLOORS
    }
    best_floor = min(fits, key=lambda floor: fits[floor][0])
    return ToxicityModel(lexicon, best_floor, *fits[best_floor][1:])
