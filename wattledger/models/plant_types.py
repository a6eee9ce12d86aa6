"""Predict a plant's production type from its meter data."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.models.features import base_energy, repartition_deterministically
from wattledger.operators.frames import with_calendar_columns, union_all
from wattledger.operators.readings import filter_measured
from wattledger.runtime import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
)
from wattledger.settings import DEFAULTS

# Periods of the day whose output distinguishes the plant types, as inclusive hour ranges.
_DAY_PARTS = {
    "night": (0, 5),
    "morning": (7, 10),
    "midday": (11, 15),
    "evening": (17, 20),
}


def build_behaviour_features(
    clean_df: DataFrame,
    min_values: int = 7 * 24,
    threshold: float = DEFAULTS.peak_threshold,
) -> DataFrame:
    """Build scale-invariant features for each plant with at least ``min_values`` energy values.

    The features cover the daily profile, mean weekend output, variability within and between days,
    and the fraction of values with zero output.
    """
    energy = base_energy(threshold)
    hour = F.col("hour_of_day")
    day_part_means = [
        F.avg(F.when(hour.between(*hour_range), energy)).alias(part)
        for part, hour_range in _DAY_PARTS.items()
    ]
    daily_df = (
        with_calendar_columns(filter_measured(clean_df))
        .groupBy("plant", "day")
        .agg(
            F.count("*").alias("values"),
            F.avg(energy).alias("level"),
            F.stddev_pop(energy).alias("spread"),
            F.avg((energy == 0).cast("int")).alias("idle"),
            *day_part_means,
        )
    )
    is_weekend = F.weekday("day") >= 5
    stats = [
        *(F.avg(part) for part in _DAY_PARTS),
        F.avg(F.when(is_weekend, F.col("level"))),
        F.avg("spread"),
        F.stddev_pop("level"),
        F.stddev_pop(F.when(~is_weekend, F.col("level"))),
    ]
    features = [*(F.try_divide(stat, F.avg("level")) for stat in stats), F.avg("idle")]
    # Round away floating-point noise from summation order, which could change a tree split.
    rounded_features = F.array(
        *(F.round(F.zeroifnull(feature), 6) for feature in features)
    )
    return (
        daily_df.groupBy("plant")
        .agg(F.sum("values").alias("values"), rounded_features.alias("behaviour"))
        .where(F.col("values") >= min_values)
        .drop("values")
    )


def predict_plant_types(
    features_df: DataFrame, plants_df: DataFrame, folds: int = 5
) -> DataFrame:
    """Return out-of-fold random forest predictions of every plant's type.

    Plants are split into ``folds``, and each fold is predicted from the labels of the others. Folds
    are assigned by feature hash, so names have no effect and duplicate plants share a fold. If all
    labels fall into one fold, each of its plants gets the majority label of the other plants.
    """
    examples = materialize(
        features_df.join(
            plants_df.select("plant", "psr_type"), "plant", "left"
        ).withColumn("fold", F.pmod(F.xxhash64("behaviour"), F.lit(folds)))
    )
    fold_predictions = run_concurrently(
        features_df.sparkSession,
        *(partial(_predict_fold, examples, fold) for fold in range(folds)),
    )
    return union_all(fold_predictions)


def held_out_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return one row with model and majority-class accuracy against the registered plant types."""
    type_counts_df = (
        predictions_df.where(F.col("psr_type").isNotNull())
        .groupBy("psr_type")
        .agg(
            F.count("*").alias("plants"),
            F.count_if(F.col("predicted_type") == F.col("psr_type")).alias("hits"),
        )
    )
    return type_counts_df.agg(
        F.zeroifnull(F.sum("plants")).alias("labelled_plants"),
        (F.sum("hits") / F.sum("plants")).alias("accuracy"),
        (F.max("plants") / F.sum("plants")).alias("commonest_type_accuracy"),
    )


def _predict_fold(examples: DataFrame, fold: int) -> DataFrame:
    examples = examples.withColumn("features", array_to_vector("behaviour"))
    held_out_df = examples.where(F.col("fold") == fold)
    training_df = examples.where(
        (F.col("fold") != fold) & F.col("psr_type").isNotNull()
    )
    classes, row_count = training_df.agg(
        F.sort_array(F.collect_set("psr_type")), F.count("*")
    ).first()
    if not classes:
        predicted, confidence = _leave_one_out_majority_label(examples)
    elif len(classes) == 1:
        predicted = F.lit(classes[0])
        confidence = F.lit(1.0)
    else:
        label = F.array_position(F.lit(classes), F.col("psr_type")) - 1
        repartitioned_df = repartition_deterministically(
            training_df, row_count, "behaviour"
        ).withColumn("label", label)
        model = RandomForestClassifier(numTrees=40, maxDepth=6, seed=0).fit(
            repartitioned_df
        )
        held_out_df = _strip_training_summary(model, examples.sparkSession).transform(
            held_out_df
        )
        predicted = F.get(F.lit(classes), F.col("prediction").cast("int"))
        confidence = F.least(F.array_max(vector_to_array("probability")), F.lit(1.0))
    return held_out_df.select(
        "plant",
        "psr_type",
        predicted.alias("predicted_type"),
        confidence.alias("confidence"),
    )


def _strip_training_summary(
    model: RandomForestClassificationModel, spark: SparkSession
) -> RandomForestClassificationModel:
    """Save and reload the model to drop its training summary.

    The summary of a freshly fitted model pulls the SparkSession into task closures, and a session
    cannot be serialised once it has run a query with observed metrics.
    """
    with scratch_scope():
        path = f"{create_scratch_folder(spark)}/forest"
        model.save(path)
        return RandomForestClassificationModel.load(path)


def _leave_one_out_majority_label(examples: DataFrame) -> tuple[Column, Column]:
    """Return the other rows' most frequent label and its share, or nulls if none is labelled."""
    label_counts = sorted(
        examples.dropna(subset="psr_type").groupBy("psr_type").count().collect()
    )
    indicators = [
        F.col("psr_type").eqNullSafe(label).cast("int") for label, _ in label_counts
    ]
    votes = F.array(
        *(count - indicator for (_, count), indicator in zip(label_counts, indicators)),
        F.lit(0),
    )
    max_votes = F.nullif(F.array_max(votes), F.lit(0))
    labels = F.lit([label for label, _ in label_counts]).cast("array<string>")
    total_votes = sum(count for _, count in label_counts) - F.col(
        "psr_type"
    ).isNotNull().cast("int")
    return F.get(
        labels, F.array_position(votes, max_votes).cast("int") - 1
    ), F.try_divide(max_votes, total_votes)
