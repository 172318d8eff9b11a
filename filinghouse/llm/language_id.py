"""Identify a text's language by selecting the character model with the lowest cross-entropy."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.llm.arrays import lengths_to_bounds, from_lists, segment_sums, to_lists
from filinghouse.llm.calibration import fit_temperature, softmax
from filinghouse.llm.kneser_ney import KneserNey, build_suffix_levels
from filinghouse.llm.sampling import sample_texts
from filinghouse.llm.tasks import (
    Batches,
    Columns,
    chunk_batches,
    map_partitions,
    broadcast_model,
    sanitize_text,
    with_computed_columns,
)
from filinghouse.scratch import cut_lineage

UNDETERMINED = "und"

_SPACE = ord(" ")
_OTHER, _MARK, _LETTER = range(3)
_CALIBRATION_FOLDS = 5
# Full texts are rarely misclassified, so calibration also uses excerpts of these lengths.
_EXCERPT_LENGTHS = (8, 32, 128)
_MIN_CALIBRATION_SAMPLES = 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and the calibration parameters that turn cross-entropies into predictions.

    A text of ``n`` characters is rejected if its cross-entropy under the best language is above
    ``ceiling + allowance / sqrt(n)`` for that language.
    """

    order: int
    languages: list[str]
    models: list[KneserNey]
    temperature: float
    ceiling: np.ndarray
    allowance: np.ndarray

    def judge(self, texts: pa.Array) -> Columns:
        """Classify a batch of texts and return the columns that ``identify_language`` adds."""
        entropies, lengths = _compute_cross_entropies(texts, self.models, self.order)
        if not self.models:
            entropies = np.zeros((len(texts), 1))
            lengths = np.zeros(len(texts))
        best_model_ids = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        is_empty = lengths == 0
        confidence = softmax(
            _compute_logits(entropies, lengths) / self.temperature
        ).max(axis=1)
        is_rejected = is_empty.copy()
        indices = np.flatnonzero(~is_empty)
        thresholds = self.ceiling[best_model_ids[indices]] + self.allowance[
            best_model_ids[indices]
        ] / np.sqrt(lengths[indices])
        is_rejected[indices] = min_entropies[indices] > thresholds
        language_codes = pa.array([UNDETERMINED, *self.languages])
        return (
            language_codes.take(np.where(is_rejected, 0, best_model_ids + 1)),
            language_codes.take(np.where(is_empty, 0, best_model_ids + 1)),
            np.where(is_empty, 0.0, confidence),
            pa.array(min_entropies, mask=is_empty),
        )


def fit(
    docs_df: DataFrame,
    order: int = 5,
    sample_bytes: int = 2 << 20,
    rejection_rate: float = 0.01,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, using a sample of at most ``sample_bytes`` per language.

    Models trained on 80% of the sample are evaluated on the 20% holdout to fit the confidence
    temperature and thresholds that reject about ``rejection_rate`` of a language's own texts. The
    final models use the full sample. A language with too few texts to calibrate rejects nothing.
    Rows with a null or without letters are ignored, and duplicate texts count once.
    """
    sample_df = sample_texts(docs_df, sample_bytes, by="lang", keep=["lang"]).select(
        "lang", sanitize_text()
    )
    is_holdout = F.crc32(F.col("text").cast("binary")) % _CALIBRATION_FOLDS == 0
    sample_df = cut_lineage(sample_df.withColumn("spare", is_holdout))
    counts = _count_ngrams(sample_df, order).toArrow()
    models = _build_models(counts, "count", order)
    calibration_models = _build_models(counts, "trial_count", order)

    labels, entropies, lengths = _evaluate_holdout(
        sample_df.where("spare"), calibration_models, order
    )
    threshold_params = dict.fromkeys(models, (np.inf, 0.0))
    for model_id, language in enumerate(calibration_models):
        is_language = labels == model_id
        if is_language.sum() >= _MIN_CALIBRATION_SAMPLES:
            threshold_params[language] = _fit_rejection_threshold(
                entropies[is_language, model_id], lengths[is_language], rejection_rate
            )
    ceiling, allowance = np.reshape(list(threshold_params.values()), (-1, 2)).T
    temperature = fit_temperature(_compute_logits(entropies, lengths), labels)
    return LanguageIdentifier(
        order, list(models), list(models.values()), temperature, ceiling, allowance
    )


def identify_language(docs_df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add a language prediction for each full text, based only on its letters and without a shuffle.

    ``best_language`` has the lowest ``cross_entropy``, in nats per character; ties are broken
    alphabetically. ``confidence`` is its calibrated probability among the trained languages.
    ``language`` equals ``best_language``, or ``und`` if the rejection threshold is exceeded. If the
    text is null or has no letters, or no languages were trained, both language columns are ``und``,
    ``confidence`` is 0 and ``cross_entropy`` is null.
    """
    broadcast_identifier = broadcast_model(docs_df.sparkSession, identifier)
    schema = (
        "language string, best_language string, confidence double, cross_entropy double"
    )
    return with_computed_columns(
        docs_df,
        sanitize_text(),
        lambda texts: broadcast_identifier.value.judge(texts),
        schema,
    )


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_by_category.get(category[0], _OTHER) for category in categories),
        np.uint8,
    )


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the ID of the one ending at each character, and the text bounds.

    Letters are lowercased, and separators between words are collapsed to a single space.
    """
    lowercased = pc.utf8_lower(texts)
    padded = "".join(f"{' ' * (order - 1)}{text} " for text in lowercased.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    bounds = lengths_to_bounds(pc.utf8_length(lowercased).to_numpy() + order)
    char_classes = _build_char_class_table()[code_points]
    has_letter = np.maximum.reduceat(char_classes, bounds[:-1]) == _LETTER
    in_word = (char_classes != _OTHER) & np.repeat(has_letter, np.diff(bounds))
    is_target = in_word | np.roll(in_word, 1)
    keep_mask = is_target.copy()
    keep_mask[bounds[:-1, None] + np.arange(order - 1)] = True
    keep_mask[-1] = True

    windows = sliding_window_view(
        np.where(in_word, code_points, _SPACE)[keep_mask], order
    )
    hashes = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += column
    window_indices = np.flatnonzero(is_target[keep_mask][order - 1 :])
    ngram_ids, unique_hashes = pd.factorize(hashes[window_indices], size_hint=1 << 16)
    unique_indices = np.zeros(len(unique_hashes), np.int64)
    unique_indices[ngram_ids] = window_indices
    return (
        windows[unique_indices],
        ngram_ids,
        lengths_to_bounds(segment_sums(is_target, bounds, np.int64)),
    )


def _compute_cross_entropies(
    texts: pa.Array, models: Sequence[KneserNey], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return nats per character for each text and model, and the number of characters scored."""
    ngrams, ngram_ids, bounds = _extract_ngrams(texts, order)
    suffix_levels = build_suffix_levels(ngrams)
    lengths = np.diff(bounds)
    total_nats = np.zeros((len(texts), len(models)))
    for model_id, model in enumerate(models):
        total_nats[:, model_id] = segment_sums(
            np.log(1 / model.probabilities(suffix_levels))[ngram_ids], bounds
        )
    return total_nats / np.maximum(lengths, 1)[:, None], lengths


def _compute_logits(entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Scale negative cross-entropies by ``sqrt(length)``, as their standard error shrinks at that rate."""
    return -entropies * np.sqrt(lengths)[:, None]


def _count_ngrams(sample_df: DataFrame, order: int) -> DataFrame:
    def count_partition_ngrams(batches: Batches) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            group_keys = chunk.select(["lang", "spare"]).to_pandas()
            for (language, is_holdout), row_indices in group_keys.groupby(
                ["lang", "spare"]
            ).indices.items():
                ngrams, ngram_ids, _ = _extract_ngrams(
                    chunk["text"].take(row_indices), order
                )
                ngram_lists = to_lists(
                    ngrams.reshape(-1), np.arange(len(ngrams) + 1) * order
                )
                counts = np.bincount(ngram_ids)
                yield [language] * len(ngrams), ngram_lists, counts, counts * (
                    not is_holdout
                )

    partial_counts_df = map_partitions(
        sample_df,
        count_partition_ngrams,
        "lang string, gram array<int>, count long, trial_count long",
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("count", "trial_count"))
    return partial_counts_df.groupBy("lang", "gram").agg(*sum_exprs)


def _build_models(counts: pa.Table, count_col: str, order: int) -> dict[str, KneserNey]:
    counts = counts.filter(pc.field(count_col) > 0)
    models = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.field("lang") == language)
        ngrams = from_lists(language_counts["gram"].combine_chunks())[0].reshape(
            -1, order
        )
        models[language] = KneserNey.from_counts(
            ngrams, language_counts[count_col].to_numpy()
        )
    return models


def _evaluate_holdout(
    holdout_df: DataFrame, models: dict[str, KneserNey], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the true label index, cross-entropies and length of each holdout text and excerpt."""
    broadcast_models = broadcast_model(holdout_df.sparkSession, list(models.values()))

    def score_texts(texts: pa.Array) -> Columns:
        entropies, lengths = _compute_cross_entropies(
            texts, broadcast_models.value, order
        )
        return entropies.tolist(), lengths

    midpoint = (F.length("text") / 2).cast("int")
    excerpts = [
        F.substring("text", midpoint, F.lit(length)) for length in _EXCERPT_LENGTHS
    ]
    texts_df = holdout_df.where(F.col("lang").isin(list(models))).select(
        "lang", F.explode(F.array_distinct(F.array("text", *excerpts))).alias("text")
    )
    scored_df = with_computed_columns(
        texts_df, F.col("text"), score_texts, "entropies array<double>, length long"
    )
    table = scored_df.where("length > 0").drop("text").toArrow()
    labels = pd.Index(list(models)).get_indexer(table["lang"].to_pylist())
    entropies = np.reshape(table["entropies"].to_pylist(), (len(table), len(models)))
    return labels, entropies, table["length"].to_numpy()


def _fit_rejection_threshold(
    entropies: np.ndarray, lengths: np.ndarray, rejection_rate: float
) -> tuple[float, float]:
    """Fit ``ceiling`` and ``allowance`` to reject about ``rejection_rate`` of a language's own texts."""
    median = np.median(entropies)
    inv_sqrt_lengths = 1 / np.sqrt(lengths)
    design_matrix = np.column_stack([np.ones(len(inv_sqrt_lengths)), inv_sqrt_lengths])
    scale_coefs = np.maximum(
        np.linalg.lstsq(design_matrix, np.abs(entropies - median))[0], 0.02
    )
    critical_value = np.quantile(
        (entropies - median) / (design_matrix @ scale_coefs),
        1 - rejection_rate,
        method="higher",
    )
    return median + critical_value * scale_coefs[0], critical_value * scale_coefs[1]
