"""Score toxicity by comparing compressed sizes under a toxic and a non-toxic dictionary.

See Frank, Chui and Witten, "Text categorization using compression models", DCC 2000.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.corpus import let, text_or_empty, with_struct_fields
from pricecast.llm.scale import materialize
from pricecast.llm.toxicity_dictionaries import (
    GAP,
    MIN_MATCH,
    train_dictionaries,
    tokenize,
)

# Calibration picks the bytes-saved threshold for flagging a window, from 1 up to this value.
MAX_BYTES_SAVED = 4

# zstandard stores a block uncompressed unless it shrinks by a few bytes, which would hide small
# savings. This padding makes every window compressible.
_WINDOW_PADDING = GAP + b"\n" * 32
_FOLDS = 5
_RIDGE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and the calibration from compressed sizes to a probability.

    A window of ``window_words`` words is flagged if it compresses at least ``min_saving`` bytes
    smaller with the toxic dictionary than with the non-toxic one. ``weights`` holds the logistic
    regression intercept, then the coefficients of the log-scaled flagged and total window counts.
    """

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    window_words: int
    min_saving: int
    weights: tuple[float, float, float]


def fit_toxicity(
    examples: DataFrame, sample_bytes: int = 12 << 20, window_words: int = 6
) -> ToxicityModel:
    """Fit a model on ``text`` and a ``toxic`` label of 0 or 1, ignoring rows with other labels.

    The dictionaries are trained on at most ``sample_bytes`` of distinct texts per class, sampled
    by text hash. The threshold and probabilities are calibrated on all examples using out-of-fold
    dictionaries, since a dictionary overfits its training texts. With only one class, every text
    scores close to that label; with no examples, every text scores 0.5.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    labelled = examples.select(
        _valid_utf8_text().alias("text"), F.col("toxic").try_cast("int")
    )
    text_bytes = F.octet_length("text")
    labelled = materialize(
        labelled.filter("toxic in (0, 1)"),
        toxic=F.sum(text_bytes * F.col("toxic")),
        ordinary=F.sum(text_bytes * (1 - F.col("toxic"))),
    )
    class_bytes = [labelled.measures[name] or 1 for name in ("ordinary", "toxic")]
    *out_of_fold, final = _train_folds(
        _sample_per_class(labelled.rows, class_bytes, sample_bytes)
    )
    counts = labelled.rows.select(
        "toxic", _count_windows(out_of_fold, window_words).alias("n")
    )
    model = ToxicityModel(*final, window_words, *_calibrate(counts))
    labelled.discard()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_windows``, ``n_flagged`` and ``score``, the probability that the text is toxic.

    The score depends only on the text, so identical texts get the same score. Null or empty text
    has no windows and scores like any short non-toxic text; long text is not truncated. Every row
    is scored, including duplicates. Existing columns with the output names are overwritten, and
    empty input returns an empty DataFrame.
    """

    def build_score_struct(counts: Column) -> Column:
        n_windows = counts[0]
        n_flagged = counts[model.min_saving]
        intercept, *coefs = model.weights
        terms = zip(_build_features(n_flagged, n_windows), coefs, strict=True)
        score = 1 / (
            1 + F.exp(-intercept - sum(feature * coef for feature, coef in terms))
        )
        return F.struct(
            n_windows.alias("n_windows"),
            n_flagged.alias("n_flagged"),
            score.alias("score"),
        )

    pair = model.toxic_dictionary, model.ordinary_dictionary
    return with_struct_fields(
        docs, let(_count_windows([pair], model.window_words), build_score_struct)
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _sample_per_class(
    labelled: DataFrame, class_bytes: list[int], max_bytes: int
) -> DataFrame:
    """Sample about twice ``max_bytes`` per class, then deduplicate and cap at ``max_bytes``."""
    fraction = F.lit([2 * max_bytes / size for size in class_bytes])[F.col("toxic")]
    unit_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    running_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(unit_hash, "text")
    )
    sampled = (
        labelled.filter(unit_hash < fraction)
        .distinct()
        .withColumn("so_far", running_bytes)
    )
    return sampled.filter(F.col("so_far") <= max_bytes).drop("so_far")


def _train_folds(sample: DataFrame) -> list[tuple[bytes, bytes]]:
    """Train a dictionary pair per held-out fold and a final pair on all data, one task each."""

    def train_fold(rows: pa.Table) -> pa.Table:
        texts = (
            rows.filter(pc.field("toxic") == label)["text"].to_pylist()
            for label in (1, 0)
        )
        pair = train_dictionaries(*map(sorted, texts))
        return pa.table({"left_out": rows["left_out"][:1], "pair": [pair]})

    pairs_by_fold = dict(
        sample.withColumn("left_out", F.explode(F.sequence(F.lit(0), F.lit(_FOLDS))))
        .filter(F.crc32("text") % _FOLDS != F.col("left_out"))
        .repartitionById(_FOLDS + 1, "left_out")
        .groupBy("left_out")
        .applyInArrow(train_fold, "left_out int, pair array<binary>")
        .collect()
    )
    return [
        pairs_by_fold.get(fold) or train_dictionaries([], [])
        for fold in range(_FOLDS + 1)
    ]


def _count_windows(
    dictionaries: Sequence[tuple[bytes, bytes]], window_words: int
) -> Column:
    """Return an array of window counts: the total, then those saving at least 1, 2, ... bytes.

    Each text is compressed with the toxic and non-toxic dictionaries for its fold.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        folds = [
            [_build_compressor(content).compress for content in pair]
            for pair in dictionaries
        ]
        counts = np.zeros((len(texts), MAX_BYTES_SAVED + 1), np.int64)
        for row, text in enumerate(scalar.as_py() for scalar in texts):
            compress_toxic, compress_nontoxic = folds[
                zlib.crc32(text.encode()) % len(folds)
            ]
            words = tokenize(text)
            starts = range(0, len(words), window_words)
            counts[row, 0] = len(starts)
            for start in starts:
                window = (
                    GAP
                    + GAP.join(words[start : start + window_words])
                    + _WINDOW_PADDING
                )
                if (
                    saving := len(compress_nontoxic(window))
                    - len(compress_toxic(window))
                ) > 0:
                    counts[row, 1 : saving + 1] += 1
        return pa.array(counts.tolist(), pa.list_(pa.int64()))

    return F.arrow_udf(count_batch, "array<long>")(_valid_utf8_text())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=MIN_MATCH,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _build_features(n_flagged: Column, n_windows: Column) -> tuple[Column, Column]:
    """Return the log-scaled flagged and total window counts, both 0 for empty text.

    Length has little effect until the text is long enough for false positives to be likely.
    """
    return F.log1p(2 * n_flagged), F.log1p(n_windows / 64)


def _calibrate(counts: DataFrame) -> tuple[int, tuple[float, ...]]:
    """Return the bytes-saved threshold with the lowest log loss, and its regression weights.

    Spark aggregates examples by their rounded features, which are log-scaled and therefore have
    low cardinality.
    """
    log_flagged, log_windows = _build_features(
        F.col("n")[F.col("saving")], F.col("n")[0]
    )
    histogram = (
        counts.withColumn(
            "saving", F.explode(F.sequence(F.lit(1), F.lit(MAX_BYTES_SAVED)))
        )
        .groupBy("saving", F.round(log_flagged, 1), F.round(log_windows, 1), "toxic")
        .count()
    )
    table = np.array(sorted(histogram.collect()), float).reshape(-1, 5)
    fits = {
        threshold: _fit_logistic_regression(*table[table[:, 0] == threshold, 1:].T)
        for threshold in range(1, MAX_BYTES_SAVED + 1)
    }
    best_threshold = min(fits, key=fits.get)
    return best_threshold, fits[best_threshold][1]


def _fit_logistic_regression(
    log_flagged: np.ndarray,
    log_windows: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
) -> tuple[float, tuple[float, ...]]:
    """Fit with Newton's method and return the log loss and weights.

    L2 regularization keeps the weights finite when the classes are separable.
    """
    features = np.stack([np.ones_like(log_flagged), log_flagged, log_windows])
    weights = np.zeros(3)
    for _ in range(50):
        probs = (1 + np.tanh(weights @ features / 2)) / 2
        gradient = features @ (counts * (probs - labels)) + _RIDGE * weights
        hessian = (
            features * counts * probs * (1 - probs)
        ) @ features.T + _RIDGE * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    loss = counts @ np.logaddexp(0, (1 - 2 * labels) * (weights @ features))
    return float(loss), tuple(weights.tolist())
