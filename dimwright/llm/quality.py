"""Text quality scoring with a Bradley-Terry model.

Each text has a *strength*, a weighted sum of its features. One text is preferred to another with probability
``sigmoid(difference of strengths)``, so the weights are fitted by minimising logistic loss on the feature differences
of preference pairs. Pairs only determine a ranking, not a decision boundary, so the acceptance threshold is chosen
separately as a quantile of the strengths of the whole corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    xxhash64,
    zip_with,
)

from dimwright.llm.batches import (
    map_texts,
    matrix_to_list_array,
    list_array_to_matrix,
    find_run_starts,
)
from dimwright.llm.frames import broadcast_if_small, sample_by_hash, select_id_and_text
from dimwright.llm.words import Words
from dimwright.sources.scratch import materialize, materializes_result

# The score of a text whose strength equals the threshold.
PASS_SCORE = 0.7

_BYTE_CLASSES = {
    "lower_case": b"abcdefghijklmnopqrstuvwxyz",
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\v\f\r",
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "bracket": b"\"'()-[]",
    "symbol": b"#$%&*+/<=>@\\^_`{|}~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_CLASS_OF_BYTE = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)]
).argmax(1)

FEATURES = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "length",
    "brevity",
    "word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_phrase_share",
)

_NGRAM_WORDS = 5
_STEPS_PER_STRENGTH = 100
_MAX_STRENGTH = 200


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, without truncation. All values are between 0 and 1."""
    words, num_texts = Words.of(texts), len(texts)
    byte_counts = np.diff(words.byte_bounds)
    flat_indices = (
        np.repeat(np.arange(num_texts) * len(_BYTE_CLASSES), byte_counts)
        + _CLASS_OF_BYTE[words.data]
    )
    class_counts = np.bincount(
        flat_indices, minlength=num_texts * len(_BYTE_CLASSES)
    ).reshape(num_texts, -1)

    def mean_per_word(
        values: np.ndarray, text_indices: np.ndarray = words.owners
    ) -> np.ndarray:
        return np.bincount(text_indices, values, num_texts) / np.maximum(
            words.counts, 1
        )

    lengths = words.ends - words.starts
    first_bytes = words.data[words.starts]
    starts_with_letter = (first_bytes >= 0x80) | (
        (first_bytes | 0x20) - np.uint8(ord("a")) < 26
    )
    equals_next_word = (words.hashes == np.roll(words.hashes, -1)) & (
        words.remaining > 1
    )
    word_text_indices, word_freqs = _count_hashes_per_text(words.hashes, words.owners)
    ngram_text_indices, ngram_freqs = _count_hashes_per_text(
        words.ngram_hashes(_NGRAM_WORDS), words.owners
    )
    max_word_freqs = np.ones(num_texts, np.int64)
    np.maximum.at(max_word_freqs, word_text_indices, word_freqs)
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(byte_counts, 1)[:, None]),
            1 - 1 / (1 + np.log1p(words.counts)),
            10 / (10 + words.counts),
            mean_per_word(np.minimum(lengths, 30)) / 30,
            mean_per_word((lengths <= 3) & starts_with_letter),
            mean_per_word(lengths > 20),
            mean_per_word(~starts_with_letter),
            mean_per_word(equals_next_word),
            (max_word_freqs - 1) / np.maximum(words.counts, 1),
            mean_per_word(word_freqs - 1, word_text_indices),
            mean_per_word(ngram_freqs - 1, ngram_text_indices),
        ]
    )


def _count_hashes_per_text(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and count of each distinct (text, hash) pair. ``text_indices`` must be ascending."""
    run_starts = find_run_starts(
        np.sort((text_indices << 40) | (hashes >> 24).view(np.int64))
    )
    return text_indices[run_starts], np.diff(run_starts, append=len(text_indices))


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text's ``features`` for each input row. Null text is treated as empty."""

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "features": matrix_to_list_array(
                compute_text_features(batch["text"]).astype(np.float32)
            ),
        }

    return map_texts(
        select_id_and_text(docs), featurize_batch, "doc_id long, features array<float>"
    )


def build_preference_pairs(
    labels: DataFrame, max_per_label: int = 20_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build preference pairs (``better_id``, ``worse_id``) from rows with ``doc_id`` and a ``label`` of 1 or 0.

    At most ``max_per_label`` rows per label are sampled by hash. Each row of the larger sample is paired with
    ``pairs_per_doc`` rows of the other, so the pair count is linear rather than quadratic in the sample size.
    """
    better_df, worse_df = (
        materialize(
            sample_by_hash(
                labels.where(col("label") == label), max_per_label, "doc_id"
            ).select(
                col("doc_id").alias(f"{side}_id"),
                (
                    row_number().over(Window.orderBy(xxhash64("doc_id"), "doc_id")) - 1
                ).alias(f"{side}_place"),
            )
        )
        for side, label in (("better", 1), ("worse", 0))
    )
    sizes = {"better": better_df.count(), "worse": worse_df.count()}
    round_size = max(1, *sizes.values())
    pair_id = col("id")
    pair_indices = labels.sparkSession.range(
        round_size * pairs_per_doc, numPartitions=1
    ).select(
        (pair_id % round_size % max(1, sizes["better"])).alias("better_place"),
        (
            (pair_id % round_size + floor(pair_id / round_size))
            % max(1, sizes["worse"])
        ).alias("worse_place"),
    )
    pairs = pair_indices.join(broadcast(better_df), "better_place").join(
        broadcast(worse_df), "worse_place"
    )
    return pairs.select("better_id", "worse_id")


@dataclass(frozen=True)
class QualityRanker:
    """Linear model of a text's strength, with one weight per entry in ``FEATURES``."""

    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        pairs: DataFrame,
        *,
        max_pairs: int = 80_000,
        penalty: float = 1e-5,
    ) -> Self:
        """Fit on a hash sample of at most ``max_pairs`` pairs, given materialized :func:`extract_features` output.

        Pairs that reference an unknown document are dropped; with no pairs, all weights are 0. ``penalty`` scales the
        L2 term added to the mean loss, which keeps the weights finite when the pairs are perfectly separable.
        """
        sample = materialize(
            sample_by_hash(
                pairs.select("better_id", "worse_id").dropna(),
                max_pairs,
                "better_id",
                "worse_id",
            )
        )
        sampled_ids = broadcast(
            sample.select(explode(array("better_id", "worse_id")).alias("doc_id"))
        )
        matched = (
            features_df.join(sampled_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.min("features").alias("features"))
        )
        matched = matched.toArrow().sort_by("doc_id")
        ids = matched["doc_id"].to_numpy()
        features = list_array_to_matrix(
            matched["features"].combine_chunks(), len(FEATURES)
        )
        pair_doc_ids = np.array(
            [column.to_numpy() for column in sample.toArrow().columns]
        )
        better, worse = features.astype(float)[
            np.searchsorted(
                ids, pair_doc_ids[:, np.isin(pair_doc_ids, ids).all(axis=0)]
            )
        ]
        return cls(fit_bradley_terry(better - worse, penalty).tolist())

    def strength(self) -> Column:
        """Return the dot product of the ``features`` column and the weights."""
        terms = zip_with(
            "features",
            lit(list(self.weights)),
            lambda feature, weight: feature * weight,
        )
        return aggregate(terms, lit(0.0), lambda total, term: total + term)


def fit_bradley_terry(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the mean of ``log(1 + exp(-differences @ weights))`` plus an L2 penalty using damped Newton steps."""
    num_pairs = max(1, len(differences))
    num_features = differences.shape[1]

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum() / num_pairs
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(num_features)
    for _ in range(100):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - error_probs @ differences / num_pairs
        hessian = (
            differences.T * error_probs * (1 - error_probs)
        ) @ differences / num_pairs + penalty * np.eye(num_features)
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def compute_strength_threshold(
    strengths_df: DataFrame, reject_share: float | None = None
) -> float:
    """Return the ``strength`` quantile below which texts are rejected, at a resolution of 0.01. Ties are never split.

    Without ``reject_share``, choose the threshold that misclassifies the fewest rows according to ``label``; if several
    are optimal, use the middle one. Only a histogram with a bounded number of bins is collected to the driver.
    """
    max_bin = _MAX_STRENGTH * _STEPS_PER_STRENGTH
    bin_id = greatest(
        lit(-max_bin), least(lit(max_bin), floor(col("strength") * _STEPS_PER_STRENGTH))
    )
    bins = strengths_df.groupBy(bin_id).agg(
        count("*"), count_if(col("label") == 1), count_if(col("label") == 0)
    )
    bin_ids, totals, positives, negatives = np.array(
        sorted(bins.collect()) or [(0, 0, 0, 0)]
    ).T
    # Threshold i rejects the i lowest bins.
    thresholds = (
        np.concatenate(
            [[bin_ids[0] - 1], (bin_ids[:-1] + 1 + bin_ids[1:]) / 2, [bin_ids[-1] + 2]]
        )
        / _STEPS_PER_STRENGTH
    )
    rejected, false_negatives, true_negatives = (
        np.cumsum([0, *counts]) for counts in (totals, positives, negatives)
    )
    if reject_share is not None or not negatives.any():
        return float(
            thresholds[
                np.searchsorted(
                    rejected, (reject_share or 0) * rejected[-1], side="right"
                )
                - 1
            ]
        )
    errors = false_negatives - true_negatives
    best = thresholds[errors == errors.min()]
    midpoint = (best[0] + best[-1]) / 2
    is_contiguous = np.count_nonzero(
        (thresholds >= best[0]) & (thresholds <= best[-1])
    ) == len(best)
    return float(midpoint if is_contiguous else best[np.abs(best - midpoint).argmin()])


@materializes_result
def score_quality(
    docs: DataFrame, labels: DataFrame, *, reject_share: float | None = None
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``: 1 for good, 0 for bad) and score every text, scanning ``docs`` once.

    Returns one row per input row: ``doc_id``, ``strength``, ``score`` from 0 to 1, and ``accepted``, which is true if
    ``score >= PASS_SCORE``. Only the text is scored, so identical texts tie, and null text is scored as empty. Null
    labels and labels of unknown documents are ignored; an id with conflicting labels is treated as bad. Unless both
    classes are present, all texts tie, and they are accepted unless all labels are bad. Null and duplicate ids pass
    through, other columns are ignored, texts are never truncated, and empty input yields empty output.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    features_df = materialize(extract_features(docs))
    labels = materialize(
        labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
            F.min("label").alias("label")
        )
    )
    ranker = QualityRanker.fit(features_df, build_preference_pairs(labels))
    strengths_df = features_df.select("doc_id", ranker.strength().alias("strength"))
    threshold = compute_strength_threshold(
        strengths_df.join(broadcast_if_small(labels), "doc_id", "left"), reject_share
    )
    score = 1 / (
        1 + exp(threshold - col("strength") - math.log(PASS_SCORE / (1 - PASS_SCORE)))
    )
    return strengths_df.withColumn("score", score).withColumn(
        "accepted", col("score") >= PASS_SCORE
    )
