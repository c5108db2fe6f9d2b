"""Impute missing or unknown weather symbols from the hourly measures."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    dayofmonth,
    floor,
    get,
    greatest,
    lit,
    log2,
)

from skyledger.learning.evaluation import Evaluation, clamp
from skyledger.operators.hours import filter_not_null, merge_repeats
from skyledger.operators.joins import lookup_join
from skyledger.schemas import (
    HOUR_KEY,
    MEASURES,
    VALID_RANGES,
    PRECIPITATION,
    PRESSURE,
    SYMBOL,
    TEMPERATURE,
    WIND_SPEED,
)
from skyledger.scratch import materialize
from skyledger.session import get_shuffle_partitions

log = logging.getLogger(__name__)

# Labelled hours on every fifth day of the month are held out for evaluation.
HOLDOUT_MODULUS = 5


def impute_symbols(fact_df: DataFrame, symbols_df: DataFrame) -> Evaluation:
    """Predict the symbol of each unlabelled or held-out hour that has all five measures.

    Hours are first counted by symbol and feature bins. A decision tree is trained on those counts,
    so the training set size is bounded by the bins rather than the fact table. Raises
    ``ValueError`` if there are hours to predict but no training data.
    """
    codes_df = symbols_df.select(col("symbol_code").alias(SYMBOL)).distinct()
    hourly_df = filter_not_null(merge_repeats(fact_df, [*MEASURES, SYMBOL]), *MEASURES)
    feature_bins = _build_feature_bins()
    hourly_df = materialize(
        lookup_join(
            hourly_df, codes_df.withColumn("actual_symbol", col(SYMBOL)), [SYMBOL]
        )
        .withColumns(feature_bins)
        .select(*HOUR_KEY, "actual_symbol", *feature_bins)
    )
    actual = col("actual_symbol")
    is_train = actual.isNotNull() & (dayofmonth("validdate") % HOLDOUT_MODULUS != 0)
    counts_df = materialize(
        hourly_df.filter(is_train).groupBy(actual, *feature_bins).count()
    )

    # Collect at most one row per code in the condition dimension, then sort most frequent first.
    class_counts = (
        counts_df.groupBy(actual).agg(F.sum("count").alias("hours")).collect()
    )
    classes = [
        code
        for code, _ in sorted(
            class_counts, key=lambda row: (-row.hours, row.actual_symbol)
        )
    ]
    if not classes:
        if not hourly_df.isEmpty():
            raise ValueError("there are no labelled hours to learn from")
        empty_df = hourly_df.select(*HOUR_KEY, actual, actual.alias("predicted_symbol"))
        return Evaluation(empty_df, "accuracy", None, None)

    label = (array_position(lit(classes), actual) - 1).cast("double")
    model = _train_decision_tree(
        counts_df.withColumn("label", label), list(feature_bins)
    )
    predicted = get(lit(classes), col("prediction").cast("int")).alias(
        "predicted_symbol"
    )
    predictions_df = model.transform(hourly_df.filter(~is_train)).select(
        *HOUR_KEY, actual, predicted
    )
    accuracy_exprs = [
        avg((actual == pred).cast("int"))
        for pred in (col("predicted_symbol"), classes[0])
    ]
    evaluation = Evaluation(
        predictions_df, "accuracy", *predictions_df.agg(*accuracy_exprs).first()
    )
    log.info("%s", evaluation)
    return evaluation


def _train_decision_tree(
    counts_df: DataFrame, feature_cols: list[str]
) -> PipelineModel:
    # Use a deterministic row order so that the tree is reproducible across runs.
    num_partitions = get_shuffle_partitions(counts_df.sparkSession)
    train_df = counts_df.repartition(
        num_partitions, *feature_cols
    ).sortWithinPartitions(*feature_cols, "label")
    tree = DecisionTreeClassifier(weightCol="count", maxDepth=9, maxBins=96, seed=0)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return Pipeline(stages=[assembler, tree]).fit(train_df)


def _build_feature_bins() -> dict[str, Column]:
    """Bin temperature by 1 degree, pressure by 4 hPa, wind by 1 m/s and precipitation by log2."""

    def clamp_measure(measure: str) -> Column:
        return clamp(col(measure), *VALID_RANGES[measure])

    return {
        "temperature_band": floor(clamp_measure(TEMPERATURE)),
        "pressure_band": floor(clamp_measure(PRESSURE) / 4),
        "wind_band": floor(clamp_measure(WIND_SPEED)),
        "precipitation_band": floor(
            log2(greatest(clamp_measure(PRECIPITATION), lit(0.01)))
        ),
    }
