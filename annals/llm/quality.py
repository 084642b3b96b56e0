"""Document quality filtering using count-based heuristics and supervised classifiers."""

import json
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from annals.llm.arrays import (
    combine,
    span_mask,
    factorize,
    hash_spans,
    owners,
    row_sums,
)
from annals.llm.logistic import Classifier, Features, fit_classifier
from annals.llm.tasks import Columns, select_id_and_text, batch_texts, with_text_columns
from annals.llm.words import Words
from annals.settings import MIB
from annals.sources.files import Folder

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_LABELS = ("quality", "toxic")
_MODEL_FILE = "classifiers.json"
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    quality_probability double, toxic_probability double"""


@dataclass(frozen=True)
class QualityModel:
    quality: Classifier
    toxic: Classifier

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so later batches can be scored with the same model."""
        content = json.dumps(asdict(self), default=np.ndarray.tolist)
        Folder(spark, path).create_text(_MODEL_FILE, content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        def build_classifier(
            buckets: list[int], weights: list[float], bias: float
        ) -> Classifier:
            return Classifier(np.array(buckets, np.int64), np.array(weights), bias)

        params = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        return cls(*(build_classifier(**params[name]) for name in _LABELS))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 8 * MIB,
) -> QualityModel:
    """Train classifiers on the ``quality`` and ``toxic`` flags in ``labels``, keyed by ``doc_id``.

    Training uses a hash-ordered sample of labelled rows, capped at ``sample_rows`` rows and
    ``sample_bytes`` of text. The sample does not depend on partitioning. Null labels and labels
    with no matching document are ignored. Conflicting labels resolve to low quality or toxic. If
    ``labels`` has no ``toxic`` column, the model classifies every document as non-toxic.
    """
    if "toxic" not in labels.columns:
        labels = labels.withColumn("toxic", lit(0))
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.min(col("quality").cast("boolean")).cast("double").alias("quality"),
        F.max(col("toxic").cast("boolean")).cast("double").alias("toxic"),
    )
    texts_df = select_id_and_text(docs).withColumn("ticket", xxhash64("doc_id", "text"))
    sizes_df = texts_df.select("doc_id", "ticket", octet_length("text").alias("size"))
    labelled_df = sizes_df.where(col("size") <= sample_bytes).join(
        doc_labels_df, "doc_id"
    )
    sampled_labels = labelled_df.orderBy("ticket").limit(sample_rows).toArrow()
    sampled_labels = sampled_labels.filter(
        np.cumsum(sampled_labels["size"].to_numpy()) <= sample_bytes
    )

    sampled_df = broadcast(
        docs.sparkSession.createDataFrame(sampled_labels, labelled_df.schema)
    )
    sample = (
        texts_df.join(sampled_df, ["doc_id", "ticket"])
        .distinct()
        .toArrow()
        .sort_by("ticket")
    )
    sample_texts = sample["text"].combine_chunks()
    features = Features.stacked(
        [*map(Features.of, batch_texts(sample_texts) or [sample_texts])]
    )
    return QualityModel(
        *(fit_classifier(features, sample[name].to_numpy()) for name in _LABELS)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_quality: float = 0.5,
    max_toxic: float = 0.5,
) -> DataFrame:
    """Add text metrics, calibrated probabilities and filter flags to each row.

    Text is split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).

    ``base_failed`` flags texts with fewer than 50 words, including null and empty ones, or with
    more than half their words in repeated trigrams. Other rows are ``kept`` if
    ``quality_probability`` is at least ``min_quality`` and ``toxic_probability`` is at most
    ``max_toxic``. Scoring depends only on the text, so duplicate rows get the same result.

    Texts are never truncated, and empty input produces empty output. Other columns pass through,
    unless overwritten by an output column of the same name.
    """
    metrics_df = with_text_columns(
        docs, partial(_compute_metrics, model), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    model_passed = (col("quality_probability") >= min_quality) & (
        col("toxic_probability") <= max_toxic
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & model_passed}
    )


def _compute_metrics(model: QualityModel, texts: pa.Array) -> Columns:
    words, features = Words(texts), Features.of(texts)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))

    n_continuation_bytes = count_per_text((words.data & 0xC0) == 0x80)
    return [
        words.counts,
        row_sums(words.ends - words.starts, words.bounds) - n_continuation_bytes,
        count_per_text(np.frombuffer(words.data.tobytes().translate(_IS_SYMBOL), bool)),
        _count_duplicate_lines(words),
        _count_repeated_words(words),
        model.quality.probability(features),
        model.toxic.probability(features),
    ]


def _count_duplicate_lines(words: Words) -> np.ndarray:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.text_bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.text_bounds[1:], newlines]))
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    row_ids = np.searchsorted(words.text_bounds, starts, side="right") - 1
    _, first_indices = np.unique(
        combine(row_ids, hash_spans(words.data, starts, ends)), return_index=True
    )
    return np.bincount(np.delete(row_ids, first_indices), minlength=len(words.counts))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes, offsets = words.windows(REPEAT_WINDOW)
    codes, _ = factorize(combine(owners(offsets), hashes))
    starts = starts[np.bincount(codes)[codes] > 1]
    return row_sums(span_mask(starts, starts + REPEAT_WINDOW, len(words)), words.bounds)
