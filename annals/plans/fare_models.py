"""Models that estimate expected fares and predict fare corrections for new trips."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    equal_null,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    right,
    struct,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from annals.functions.compare import all_of
from annals.functions.epoch import seconds_between
from annals.operators.events import CREATE, UPDATE, op_in
from annals.operators.latest import first_per_key
from annals.operators.lookup import Lookup
from annals.sources.scratch import cached, materialize
from annals.trips import (
    TIMESTAMP_COLUMNS,
    TRIP_SPEC,
    ZIP_COLUMNS,
    read_changes,
    read_history,
)

# A trip is plausible if its fare, miles and minutes are positive and do not exceed these bounds.
PLAUSIBLE_UPPER_BOUNDS = {"fare_amount": 500, "trip_distance": 100, "minutes": 360}

# Hold out 25% of trips from training, selected by the last hex digit of their key.
HOLDOUT_KEY_SUFFIXES = ("0", "1", "2", "3")

# One-hot encode zips with at least this share of trips: at most 50 each for pickup and dropoff.
_FREQUENT_ZIP_SHARE = 0.02
_RIDGE_PENALTY = 1e-4


def with_minutes(trips: DataFrame) -> DataFrame:
    seconds = seconds_between(*map(col, TIMESTAMP_COLUMNS)).cast("double")
    return trips.withColumn("minutes", seconds / 60)


def is_plausible() -> Column:
    return all_of(
        (col(name) > 0) & (col(name) <= upper_bound)
        for name, upper_bound in PLAUSIBLE_UPPER_BOUNDS.items()
    )


def fit_tariff(trips: DataFrame) -> DataFrame:
    """Fit an OLS regression of fare on miles and minutes over plausible trips, returning one row.

    A single aggregation computes the means and covariances for the closed-form solution.
    The coefficients are null if the covariance matrix of miles and minutes is singular.
    """
    x = "trip_distance"
    t = "minutes"
    y = "fare_amount"
    covariance_pairs = {
        "xx": (x, x),
        "xt": (x, t),
        "tt": (t, t),
        "xy": (x, y),
        "ty": (t, y),
        "yy": (y, y),
    }
    return (
        with_minutes(trips)
        .where(is_plausible())
        .agg(
            count("*").alias("training_rows"),
            *(
                avg(column).alias(name)
                for name, column in {"x": x, "t": t, "y": y}.items()
            ),
            *(covar_pop(*pair).alias(name) for name, pair in covariance_pairs.items()),
        )
        .selectExpr(
            "*",
            "try_divide(xy * tt - ty * xt, xx * tt - xt * xt) AS per_mile",
            "try_divide(ty * xx - xy * xt, xx * tt - xt * xt) AS per_minute",
        )
        .selectExpr(
            "training_rows",
            "y - per_mile * x - per_minute * t AS intercept",
            "per_mile",
            "per_minute",
            "sqrt(abs(yy - per_mile * xy - per_minute * ty)) AS rmse",
        )
    )


def label_created_trips(changes: DataFrame) -> DataFrame:
    """Return each trip as first created, labeled ``corrected`` if a later update changed its fare."""
    event_order = struct(*TRIP_SPEC.order)
    created_trips = Lookup(
        first_per_key(
            changes.where(op_in(CREATE)), TRIP_SPEC.key, TRIP_SPEC.order
        ).select(
            "trip_id",
            event_order.alias("created"),
            struct(*TRIP_SPEC.values).alias("creation"),
        ),
        TRIP_SPEC.key,
    )
    corrected_trips = (
        created_trips.join_to(changes.where(op_in(UPDATE)))
        .where(
            (event_order > col("created"))
            & ~equal_null("fare_amount", "creation.fare_amount")
        )
        .select("trip_id", lit(True).alias("corrected"))
        .distinct()
    )
    return created_trips.rows.join(corrected_trips, "trip_id", "left").select(
        "trip_id", "creation.*", isnotnull("corrected").alias("corrected")
    )


def score_risk(training_trips: DataFrame, trips: DataFrame) -> DataFrame:
    """Fit on ``training_trips`` and add ``risk``, the probability of ``corrected``, to ``trips``.

    Uses logistic regression via iteratively reweighted least squares, which needs only a few passes.
    """
    row_count, corrected_count = training_trips.agg(
        count("*"), count_if("corrected")
    ).first()
    if corrected_count in (0, row_count):
        return trips.withColumn("risk", lit((corrected_count + 1) / (row_count + 2)))

    features = _ride_features(training_trips) | _zip_features(training_trips, row_count)
    features = {
        name: zeroifnull(value.cast("double")) for name, value in features.items()
    }
    assembler = VectorAssembler(inputCols=[*features], outputCol="features")

    def assemble_features(df: DataFrame) -> DataFrame:
        return assembler.transform(with_minutes(df).withColumns(features))

    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4, predictionCol="risk"
    )
    with cached(
        assemble_features(training_trips).selectExpr(
            "features", "int(corrected) AS label"
        )
    ) as examples:
        model = regression.fit(examples)
    return model.transform(assemble_features(trips)).select(*trips.columns, "risk")


def fare_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base fare and per-mile and per-minute rates to the current trip versions."""
    return fit_tariff(read_history(spark, data_dir).where("is_current"))


def predict_fare_correction_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every created trip with the probability that its fare will be corrected.

    To avoid leakage, features use only values known at creation. ``held_out`` trips are excluded
    from training, so they can be used to evaluate the model.
    """
    is_held_out = right("trip_id", lit(1)).isin(*HOLDOUT_KEY_SUFFIXES)
    labeled_trips = label_created_trips(read_changes(spark, data_dir)).withColumn(
        "held_out", is_held_out
    )
    trips = materialize(labeled_trips, "creations").rows
    scored_trips = score_risk(trips.where("NOT held_out"), trips)
    return scored_trips.select("trip_id", "corrected", "held_out", "risk")


def _ride_features(training_trips: DataFrame) -> dict[str, Column]:
    """Build features for fare, distance, duration, deviation from the tariff, and pickup hour."""
    features = {
        f"log_{name}": log1p(least(greatest(name, lit(0)), lit(upper_bound)))
        for name, upper_bound in PLAUSIBLE_UPPER_BOUNDS.items()
    }
    tariff = fit_tariff(training_trips).first()
    expected_fare = (
        lit(tariff.intercept)
        + lit(tariff.per_mile) * col("trip_distance")
        + lit(tariff.per_minute) * col("minutes")
    )
    fare_deviation = when(
        is_plausible(), tanh(log(try_divide("fare_amount", expected_fare)))
    )
    features |= {
        "plausible": is_plausible(),
        "excess": fare_deviation,
        "overcharged": fare_deviation > 0.1,
        "undercharged": fare_deviation < -0.1,
    }
    pickup_hour = F.hour("tpep_pickup_datetime")
    return features | {f"hour_{hour}": pickup_hour == hour for hour in range(24)}


def _zip_features(training_trips: DataFrame, row_count: int) -> dict[str, Column]:
    frequent_zips = (
        training_trips.unpivot([], [*ZIP_COLUMNS], "side", "code")
        .groupBy("side", "code")
        .count()
        .where(col("count") >= _FREQUENT_ZIP_SHARE * row_count)
        .orderBy("side", "code")
        .take(int(len(ZIP_COLUMNS) / _FREQUENT_ZIP_SHARE))
    )
    return {
        f"zip_{i}": col(row.side).eqNullSafe(row.code)
        for i, row in enumerate(frequent_zips)
    }
