"""Anomaly scoring and ranking for update events.

Each update is described by categorical features, such as the magnitude of its fare change. The
model is a histogram of distinct trips per feature value. A value contributes
``log2(max_count / count)`` bits to the update's score, so common values contribute almost nothing.
See Goldstein and Dengel, "Histogram-based outlier score" (KI 2012).
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    desc,
    floor,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    posexplode,
    rint,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from annals.functions.compare import any_field_differs
from annals.operators.events import image_columns
from annals.operators.lookup import Lookup
from annals.plans.feed import filter_complete_updates
from annals.sources.scratch import materialize
from annals.trips import (
    ROW_IMAGE_SCHEMA,
    NUMERIC_COLUMNS,
    TRACKED_COLUMNS,
    ZIP_COLUMNS,
    read_change_feed,
)

# Values are bucketed by sign and by these powers of two, which bounds the model size.
_EXPONENTS = range(-7, 21)
_MAGNITUDE_BUCKETS = [
    "none",
    "not a number",
    "zero",
    *(f"{s}2^{e}" for e in _EXPONENTS for s in "+-"),
]
_ZIP_FORMATS = ["null", "code", "long text", "garbled code", "placeholder"]


@dataclass(frozen=True)
class CategoricalFeature:
    """A feature whose ``value`` is an index into ``labels``, or null where it does not apply."""

    name: str
    labels: Sequence[str]
    value: Column

    def finding(self, surprisal: Sequence[float]) -> Column:
        """Return a struct of the feature value's surprisal (``bits``) and label (``reason``)."""
        entries = [
            {"bits": bits, "reason": f"{self.name}: {label}"}
            for bits, label in zip(surprisal, self.labels)
        ]
        lookup = from_json(
            lit(json.dumps(entries)), "array<struct<bits:double,reason:string>>"
        )
        return get(lookup, self.value)


def build_update_features() -> list[CategoricalFeature]:
    """Build the categorical features used to score updates.

    A column's features are null unless it changed, so a change is only compared with other changes
    to the same column.
    """
    changed = {
        name: any_field_differs("before", "after", [name])
        for name in ROW_IMAGE_SCHEMA.names
    }
    mask_labels = [
        ", ".join(name for bit, name in enumerate(changed) if mask >> bit & 1)
        or "nothing"
        for mask in range(2 ** len(changed))
    ]
    changed_mask = sum(
        is_changed.cast("int") * 2**bit
        for bit, is_changed in enumerate(changed.values())
    )
    features = [CategoricalFeature("changed", mask_labels, changed_mask)]
    for name in NUMERIC_COLUMNS:
        old = col(f"before.{name}")
        new = col(f"after.{name}")
        metrics = {
            "step": new - old,
            "relative step": try_divide(new - old, old),
            "result": new,
        }
        for metric, value in metrics.items():
            features.append(
                CategoricalFeature(
                    f"{name} {metric}",
                    _MAGNITUDE_BUCKETS,
                    when(changed[name], _magnitude_bucket_index(value)),
                )
            )
    transition_labels = [
        " to ".join(formats) for formats in product(_ZIP_FORMATS, repeat=2)
    ]
    for name in ZIP_COLUMNS:
        transition = _zip_format_index(col(f"before.{name}")) * len(
            _ZIP_FORMATS
        ) + _zip_format_index(col(f"after.{name}"))
        features.append(
            CategoricalFeature(name, transition_labels, when(changed[name], transition))
        )
    return features


def fit_surprisal(
    updates: DataFrame, features: Sequence[CategoricalFeature]
) -> list[list[float]]:
    """Compute the surprisal, in bits, of each value of each feature. Unseen values score highest.

    Counts distinct trips rather than updates, so one stuck taxi meter cannot skew the baseline.
    """
    feature_values = posexplode(array(*(feature.value for feature in features))).alias(
        "trait", "value"
    )
    trip_counts = (
        updates.select(xxhash64("after.trip_id").alias("trip"), feature_values)
        .where("value IS NOT NULL")
        .groupBy("trait", "value")
        .agg(approx_count_distinct("trip"))
    )
    histograms = [[0.5] * len(feature.labels) for feature in features]
    # Safe to collect: there is at most one row per label.
    for feature_index, value_index, trip_count in trip_counts.collect():
        histograms[feature_index][value_index] = trip_count
    return [
        [math.log2(max(histogram) / count) for count in histogram]
        for histogram in histograms
    ]


def score_updates(
    updates: DataFrame,
    features: Sequence[CategoricalFeature],
    surprisal: Sequence[Sequence[float]],
) -> DataFrame:
    """Add each update's anomaly ``score``, with its highest-scoring feature as the ``reason``."""
    feature_scores = {
        f"_finding_{i}": feature.finding(surprisal[i])
        for i, feature in enumerate(features)
    }
    score = sum(zeroifnull(f"{name}.bits") for name in feature_scores)
    output_columns = {
        "score": rint(score * 100) / 100,
        "reason": greatest(*feature_scores)["reason"],
    }
    return (
        updates.withColumns(feature_scores)
        .withColumns(output_columns)
        .drop(*feature_scores)
    )


def rank_anomalous_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every update with its ``rank``, ``score``, ``reason`` and before/after values.

    Rank 1 is the most anomalous. Updates with the same score share a rank.
    """
    updates = filter_complete_updates(read_change_feed(spark, data_dir))
    features = build_update_features()
    scored = score_updates(updates, features, fit_surprisal(updates, features)).select(
        *("score", "reason", "change_id", "batch_id", "after.trip_id", "ts_ms"),
        *image_columns("before", TRACKED_COLUMNS),
        *image_columns("after", TRACKED_COLUMNS),
    )
    scored = materialize(scored.distinct(), "scores").rows
    # Scores have two decimals, so this unpartitioned window covers only a few thousand distinct
    # scores and avoids a global sort of the updates.
    higher_scores_window = Window.orderBy(desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = zeroifnull(F.sum("count").over(higher_scores_window)) + 1
    rank_lookup = Lookup(
        scored.groupBy("score").count().select("score", rank.alias("rank")), ["score"]
    )
    return rank_lookup.join_to(scored).select("rank", *scored.columns)


def _magnitude_bucket_index(value: Column) -> Column:
    """Return the index of the value's bucket in ``_MAGNITUDE_BUCKETS``."""
    min_exponent = lit(_EXPONENTS[0])
    max_exponent = lit(_EXPONENTS[-1])
    exponent = least(greatest(floor(log2(F.abs(value))), min_exponent), max_exponent)
    bucket = 3 + 2 * (exponent - min_exponent).cast("int") + (value < 0).cast("int")
    return (
        when(value.isNull(), 0)
        .when(value.isNaN(), 1)
        .when(value == 0, 2)
        .otherwise(bucket)
    )


def _zip_format_index(zip_code: Column) -> Column:
    """Return the index of the ZIP code's format in ``_ZIP_FORMATS``."""
    return (
        when(zip_code.isNull(), _ZIP_FORMATS.index("null"))
        .when(zip_code.rlike(r"\A[1-9][0-9]{3,4}\z"), _ZIP_FORMATS.index("code"))
        .when(length(zip_code) > 10, _ZIP_FORMATS.index("long text"))
        .when(zip_code.rlike(r"\p{Nd}"), _ZIP_FORMATS.index("garbled code"))
        .otherwise(_ZIP_FORMATS.index("placeholder"))
    )
