"""Quality rules based on tokenizer fertility under pretrained vocabularies.

Prose has a stable number of characters per token in a given language. Markup, noise and wrongly decoded text produce
much shorter tokens or trigger byte fallback, and repetitive text has low token entropy. Typical values vary widely
between languages and scripts, so each is compared with its own corpus-wide quartiles.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    log2,
    percentile,
    size,
    sqrt,
    struct,
    when,
)

from gridflow.execution import broadcast_if_small
from gridflow.llm.arrays import Ragged, lengths_to_offsets, ratio, struct_array
from gridflow.llm.corpus import WorkerSingleton, of_texts
from gridflow.llm.text_statistics import BASE_COUNTS, base_counts, entropy
from gridflow.llm.vocabularies import load_vocabulary, read_vocabulary
from gridflow.llm.words import WordEncodingCache, Words, split_words
from gridflow.sources.scratch import materialize

# Unicode script names. Letters of any other script count as "Other", and a text without letters has "None".
SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Thai Hangul Hiragana Katakana Han".split()

_MEASURES = ("chars_per_token", "fallback_share", "relative_entropy")
# Entropy grows with text length, so it is averaged over equal-sized segments of at most this many tokens.
ENTROPY_SEGMENT_TOKENS = 128


@dataclass(frozen=True)
class OutlierBands:
    """Outlier thresholds: a band extends ``reach`` interquartile ranges (IQRs) from the median of a language and script.

    Metrics of shorter-than-usual texts have higher variance, so their bands widen accordingly. A language with fewer
    than ``min_group`` documents in a script falls back to the script's quartiles and ``script_reach``. To avoid
    zero-width bands on a very uniform corpus, the IQR has a floor of ``min_range``, scaled by the median when that
    exceeds 1.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    reach: float = 3.0
    script_reach: float = 9.0
    min_range: float = 0.015
    min_group: int = 10


def fertility_report(
    docs: DataFrame,
    vocabularies: Mapping[str, str],
    bands: OutlierBands = OutlierBands(),
) -> DataFrame:
    """Return one row per document with its counts, its metrics for each vocabulary (name to file), and ``kept``.

    ``base_failed`` flags texts that are too short or too repetitive; these are excluded when computing the bands.
    ``out_of_band`` lists the metrics that are outliers under every vocabulary, so one vocabulary's quirks cannot
    reject a document. A document is kept if neither applies.

    Null or empty texts get all zeros and fail the base rules; long texts are not truncated. A null or missing
    ``lang`` is treated as a separate language. Ids are passed through and may be null, and duplicate rows are all
    counted. Band limits are inclusive. Other columns are ignored, and empty input returns no rows.
    """
    meter = WorkerSingleton(
        docs.sparkSession,
        _FertilityMeter,
        {name: read_vocabulary(file) for name, file in vocabularies.items()},
    )
    metric_cols = [f"{name}_{metric}" for name in vocabularies for metric in _MEASURES]
    fields = [
        *(f"{count_col} long" for count_col in BASE_COUNTS),
        "script string",
        *(f"{name}_n_tokens long" for name in vocabularies),
        *(f"{metric_col} double" for metric_col in metric_cols),
    ]
    metrics_struct = of_texts(
        partial(_measure_fertility, meter), ", ".join(fields), bytes_at_once=4 << 20
    )
    lang = (
        (col("lang") if "lang" in docs.columns else lit(None))
        .cast("string")
        .alias("lang")
    )
    doc_metrics = docs.select("doc_id", lang, metrics_struct.alias("measures")).select(
        "doc_id", "measures.*", "lang"
    )
    too_repetitive = 100 * col("n_repeat_words") > bands.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < bands.min_words) | too_repetitive
    doc_metrics = materialize(
        doc_metrics.withColumn("base_failed", base_failed), "fertility"
    )

    outlier_flags = {
        metric: reduce(
            and_, (_is_outlier(name, metric, bands) for name in vocabularies)
        )
        for metric in _MEASURES
    }
    out_of_band = array_compact(
        array(
            *(when(is_outlier, metric) for metric, is_outlier in outlier_flags.items())
        )
    )
    leading_cols = ["doc_id", *BASE_COUNTS, "base_failed"]
    return _with_group_quartiles(doc_metrics, metric_cols, bands).select(
        *leading_cols,
        (~col("base_failed") & (size(out_of_band) == 0)).alias("kept"),
        out_of_band.alias("out_of_band"),
        *(name for name in doc_metrics.columns if name not in leading_cols),
    )


def _with_group_quartiles(
    doc_metrics: DataFrame, metric_cols: Sequence[str], bands: OutlierBands
) -> DataFrame:
    """Add exact group quartiles as ``usual``. Metrics are rounded first to keep each group's aggregation state small."""
    quartiles = struct(
        F.median(F.round(log2("n_words"), 1)).alias("log_words"),
        *(
            percentile(F.round(metric_col, 3), [0.25, 0.5, 0.75]).alias(metric_col)
            for metric_col in metric_cols
        ),
    )
    grouped = doc_metrics.withColumn("group", struct("lang", "script"))
    valid_docs = grouped.where(~col("base_failed"))
    language_stats = valid_docs.groupBy("group").agg(
        quartiles.alias("of_language"), count("*").alias("documents")
    )
    script_stats = valid_docs.groupBy("script").agg(quartiles.alias("of_script"))
    return (
        grouped.join(
            broadcast_if_small(
                language_stats.where(col("documents") >= bands.min_group)
            ),
            "group",
            "left",
        )
        .join(broadcast_if_small(script_stats), "script", "left")
        .withColumn("usual", coalesce("of_language", "of_script"))
        .withColumn(
            "reach",
            when(isnull("of_language"), bands.script_reach).otherwise(bands.reach),
        )
    )


def _is_outlier(vocabulary: str, metric: str, bands: OutlierBands) -> Column:
    metric_col = f"{vocabulary}_{metric}"
    q1, median, q3 = (col("usual")[metric_col][i] for i in range(3))
    length_factor = F.pow(2, "usual.log_words") / greatest("n_words", lit(1))
    iqr = greatest(q3 - q1, bands.min_range * greatest(median, lit(1)))
    deviation = (col(metric_col) - median) / (
        iqr * sqrt(greatest(length_factor, lit(1)))
    )
    # A low fallback share or high entropy never counts as an outlier.
    outlier_scores = {
        "chars_per_token": F.abs(deviation),
        "fallback_share": deviation,
        "relative_entropy": -deviation,
    }
    return outlier_scores[metric] > col("reach")


def _measure_fertility(meter: WorkerSingleton, texts: Ragged) -> pa.Array:
    return meter.get().measure(texts)


class _FertilityMeter:
    """Computes fertility metrics. Fertility is defined per word, so whitespace between words adds no tokens."""

    def __init__(self, contents: Mapping[str, bytes]):
        vocabularies = {
            name: load_vocabulary(content) for name, content in contents.items()
        }
        self._encoders = {
            name: WordEncodingCache(vocabulary.encode_words, 6 << 20)
            for name, vocabulary in vocabularies.items()
        }
        self._fallback = {
            name: vocabulary.fallback_ids() for name, vocabulary in vocabularies.items()
        }

    def measure(self, texts: Ragged) -> pa.Array:
        words = split_words(texts)
        counts = base_counts(texts, words)
        token_counts, metrics = {}, {}
        for name, encode in self._encoders.items():
            ids = encode(words)
            token_counts[f"{name}_n_tokens"] = ids.lengths
            metrics[f"{name}_chars_per_token"] = ratio(
                counts["word_chars"], ids.lengths
            )
            is_fallback = ids.holding(self._fallback[name][ids.values])
            metrics[f"{name}_fallback_share"] = ratio(is_fallback.reduce(), ids.lengths)
            metrics[f"{name}_relative_entropy"] = _relative_entropy(ids)
        return struct_array(
            **counts, script=_detect_dominant_scripts(words), **token_counts, **metrics
        )


def _relative_entropy(ids: Ragged) -> np.ndarray:
    """Return each text's mean token entropy per segment, normalized by the maximum (all tokens distinct)."""
    segment_counts = -(-ids.lengths // ENTROPY_SEGMENT_TOKENS)
    by_text = Ragged(
        np.repeat(np.arange(len(ids)), segment_counts),
        lengths_to_offsets(segment_counts),
    )
    text_idx = by_text.values
    starts = (
        ids.offsets[text_idx]
        + by_text.places() * ids.lengths[text_idx] // segment_counts[text_idx]
    )
    segments = Ragged(ids.values, np.append(starts, len(ids.values)))
    normalized_entropy = entropy(segments.frequencies()) / np.log2(
        np.maximum(segments.lengths, 2)
    )
    return ratio(by_text.holding(normalized_entropy).reduce(), segment_counts)


def _detect_dominant_scripts(words: Words) -> pa.Array:
    """Return each text's most common script, by the first letter of each word. Ties go to the script listed first."""
    names = [*SCRIPTS, "Other", "None"]
    word_strings = words.spellings.to_binary().view(pa.string())
    initials = (
        pc.extract_regex(word_strings, r"(?P<letter>\pL|$)")
        .field("letter")
        .dictionary_encode()
    )
    patterns = [*(rf"\p{{{script}}}" for script in SCRIPTS), r"\pL", "$"]
    matches = [
        pc.match_substring_regex(initials.dictionary, pattern).to_numpy(False)
        for pattern in patterns
    ]
    word_scripts = np.argmax(matches, axis=0)[initials.indices.to_numpy()][
        words.of_texts.values
    ]
    n_texts = len(words.of_texts)
    counts = np.bincount(
        words.of_texts.owners() * len(names) + word_scripts,
        minlength=n_texts * len(names),
    )
    script_counts = counts.reshape(n_texts, len(names))[:, :-1]
    return pa.array(names).take(
        np.where(
            script_counts.any(axis=1), script_counts.argmax(axis=1), len(names) - 1
        )
    )
