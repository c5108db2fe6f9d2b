"""Forecasts of temperature six hours ahead and of rain three hours ahead.

Both models are trained in a single pass over the hours before a split time and evaluated on the
remaining hours. Features only use readings lagged by at least the lead time, to prevent leakage.
"""

import logging
import math
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    lit,
    log1p,
    pmod,
    radians,
    rint,
    sin,
    when,
)

from skyledger.functions.clock import HOURS_PER_DAY, wall_time
from skyledger.functions.values import weighted_mean
from skyledger.learning.evaluation import Evaluation, clamp
from skyledger.learning.linear import LinearModel
from skyledger.operators.hours import earlier, filter_not_null, hours_with_history
from skyledger.schemas import (
    HOUR_KEY,
    PRECIPITATION,
    PRESSURE,
    TEMPERATURE,
    WET_HOUR_MM,
)
from skyledger.scratch import materialize

log = logging.getLogger(__name__)

TEMPERATURE_LEAD_HOURS = 6
RAIN_LEAD_HOURS = 3

# Feature lags for each model, in hours before the target hour.
_TEMPERATURE_LAGS = (7, 12, 18, 24, 30)
_RAIN_LAGS = (3, 4, 6)

_MAX_TEMPERATURE_CHANGE_C = 30.0
_STANDARD_PRESSURE_HPA = 1013.25
_BINS_PER_UNIT = 8
_FEATURE_PREFIX = "input_"


def temperature_cases(fact: DataFrame) -> DataFrame:
    """Build an example for each location-hour with a temperature both then and six hours earlier.

    The features are local solar time and the lagged temperatures minus the last known temperature.
    """
    last_known = earlier(TEMPERATURE, TEMPERATURE_LEAD_HOURS)
    longitude = coalesce(earlier("lon", TEMPERATURE_LEAD_HOURS), "lon")
    solar_angle = pmod("hour_no", HOURS_PER_DAY) * (math.tau / HOURS_PER_DAY) + radians(
        longitude
    )
    features = {
        "constant": lit(1.0),
        "sun_sin": sin(solar_angle),
        "sun_cos": cos(solar_angle),
    }
    for lag in _TEMPERATURE_LAGS:
        change = earlier(TEMPERATURE, lag) - last_known
        features[f"t_{lag}h"] = clamp(
            change, -_MAX_TEMPERATURE_CHANGE_C, _MAX_TEMPERATURE_CHANGE_C
        )

    examples = hours_with_history(
        fact, [TEMPERATURE, "lon"], max(_TEMPERATURE_LAGS)
    ).select(
        *HOUR_KEY,
        col(TEMPERATURE).alias("actual_c"),
        last_known.alias("baseline_c"),
        *_build_feature_columns(features),
    )
    return filter_not_null(examples, "actual_c", "baseline_c")


def train_temperature_model(examples: DataFrame, model_dir: str) -> LinearModel:
    """Fit a linear model of the six-hour temperature change and save it to a new directory."""
    change = clamp(
        col("actual_c") - col("baseline_c"),
        -_MAX_TEMPERATURE_CHANGE_C,
        _MAX_TEMPERATURE_CHANGE_C,
    )
    model = LinearModel.fit(
        examples.withColumn("change", change), _get_feature_names(examples), "change"
    )
    model.save(examples.sparkSession, model_dir)
    return model


def predict_temperature(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Return ``predicted_c`` for each example, using a newly trained or loaded model."""
    predicted = (col("baseline_c") + model.prediction()).alias("predicted_c")
    return examples.select(*HOUR_KEY, "actual_c", "baseline_c", predicted)


def forecast_temperature(
    fact: DataFrame, test_start: datetime, model_dir: str
) -> Evaluation:
    """Train a model, save it to a new directory, and evaluate it against a persistence baseline."""
    train_df, test_df = _split_train_test(fact, temperature_cases, test_start)
    predictions = materialize(
        predict_temperature(train_temperature_model(train_df, model_dir), test_df)
    )
    errors = [
        avg(F.abs(col(c) - col("actual_c"))) for c in ("predicted_c", "baseline_c")
    ]
    evaluation = Evaluation(
        predictions, "mean absolute error", *predictions.agg(*errors).first()
    )
    log.info("%s, saved in %s", evaluation, model_dir)
    return evaluation


def rain_cases(fact: DataFrame) -> DataFrame:
    """Build an example for each location-hour with precipitation data then and three hours earlier.

    The features are recent precipitation, pressure, and pressure trend, each scaled so that 1
    represents a substantial deviation.
    """
    last_known = earlier(PRECIPITATION, RAIN_LEAD_HOURS)
    pressure = earlier(PRESSURE, RAIN_LEAD_HOURS)
    features = {
        "was_wet": (last_known >= WET_HOUR_MM).cast("double"),
        "pressure": clamp((pressure - _STANDARD_PRESSURE_HPA) / 10, -6.0, 6.0),
        "pressure_trend": clamp(
            (pressure - earlier(PRESSURE, max(_RAIN_LAGS))) / 2, -5.0, 5.0
        ),
    }
    for lag in _RAIN_LAGS:
        amount = coalesce(earlier(PRECIPITATION, lag), last_known)
        features[f"rain_{lag}h"] = log1p(clamp(amount, 0.0, 100.0))

    examples = hours_with_history(
        fact, [PRECIPITATION, PRESSURE], max(_RAIN_LAGS)
    ).select(
        *HOUR_KEY,
        when(last_known.isNotNull(), col(PRECIPITATION) >= WET_HOUR_MM).alias("is_wet"),
        *_build_feature_columns(features),
    )
    return filter_not_null(examples, "is_wet")


def count_rain_examples(examples: DataFrame) -> DataFrame:
    """Return the ``count`` of wet and dry examples for each combination of feature bins.

    Binning bounds the row count, so logistic regression iterations never scan the fact table.
    """
    binned_features = [
        (rint(col(name) * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias(name)
        for name in _get_feature_names(examples)
    ]
    binned_df = examples.select(
        *binned_features, col("is_wet").cast("double").alias("label")
    )
    # Add one all-zero example per class as a prior, so a model can be fit even with no history.
    prior = examples.sparkSession.tvf.explode(lit([0.0, 1.0])).toDF("label")
    prior = prior.withColumns(dict.fromkeys(_get_feature_names(examples), lit(0.0)))
    return binned_df.unionByName(prior).groupBy(binned_df.columns).count()


def train_rain_model(counts: DataFrame, model_dir: str) -> PipelineModel:
    """Fit a logistic model on :func:`count_rain_examples` output and save it to a new directory."""
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
    )
    assembler = VectorAssembler(
        inputCols=_get_feature_names(counts), outputCol="features"
    )
    Pipeline(stages=[assembler, estimator]).fit(counts).save(model_dir)
    # Reload to drop the training summary, which holds the session and cannot be serialized to tasks.
    return PipelineModel.load(model_dir)


def predict_rain(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return ``wet_probability`` for each example, using a newly trained or loaded model."""
    wet_probability = vector_to_array(col("probability"))[1].alias("wet_probability")
    return model.transform(examples).select(*HOUR_KEY, "is_wet", wet_probability)


def forecast_rain(fact: DataFrame, test_start: datetime, model_dir: str) -> Evaluation:
    """Train a model, save it to a new directory, and evaluate it against the historical wet-hour rate."""
    train_df, test_df = _split_train_test(fact, rain_cases, test_start)
    counts = materialize(count_rain_examples(train_df))
    predictions = materialize(
        predict_rain(train_rain_model(counts, model_dir), test_df)
    )
    base_rate = counts.agg(weighted_mean("label", "count")).first()[0]
    errors = [
        avg(F.pow(probability - col("is_wet").cast("double"), 2))
        for probability in (col("wet_probability"), lit(base_rate))
    ]
    evaluation = Evaluation(
        predictions, "mean squared error", *predictions.agg(*errors).first()
    )
    log.info("%s, saved in %s", evaluation, model_dir)
    return evaluation


def _build_feature_columns(features: dict[str, Column]) -> list[Column]:
    """Prefix feature names and fill nulls with zero, as each is a deviation from a neutral value."""
    return [
        coalesce(value, lit(0.0)).alias(_FEATURE_PREFIX + name)
        for name, value in features.items()
    ]


def _get_feature_names(examples: DataFrame) -> list[str]:
    return [column for column in examples.columns if column.startswith(_FEATURE_PREFIX)]


def _split_train_test(
    fact: DataFrame,
    build_examples: Callable[[DataFrame], DataFrame],
    test_start: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test examples at ``test_start``; each set scans only the hours it needs."""
    valid_time = col("validdate")
    split_time = wall_time(test_start)
    lookback_start = wall_time(
        test_start - timedelta(hours=max(*_TEMPERATURE_LAGS, *_RAIN_LAGS))
    )
    recent_examples = build_examples(fact.filter(valid_time >= lookback_start))
    return build_examples(fact.filter(valid_time < split_time)), recent_examples.filter(
        valid_time >= split_time
    )
