"""A model of trip duration, trained and scored with Spark ML.

Gradient-boosted trees predict trip_duration_minutes from distance, pickup
hour, weekday and the usual pace at the pickup and dropoff locations, in
minutes a mile over the training trips. Trips are split into
training and held-out sets by a hash of the whole row, so the split is
deterministic, needs no extra pass, and repeated rows never straddle it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOCATIONS = {"PULocationID": "pickup_pace", "DOLocationID": "dropoff_pace"}
PLAIN = ["trip_distance", "pickup_hour", "pickup_day_of_week"]
FEATURES = [*PLAIN, *LOCATIONS.values()]
LABEL = "trip_duration_minutes"
# A location's pace counts as much as that of this many average trips from anywhere.
PRIOR_TRIPS = 20
# Most trips, about, that the trees are grown on.
MAX_TRAINING_TRIPS = 5_000_000
# Share of trips, in tenths, held out for scoring.
HELD_OUT_TENTHS = 2


def split_trips(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) by a hash of every column of the trip."""
    bucket = F.pmod(F.xxhash64(*clean.columns), F.lit(10))
    tagged = clean.withColumn("_held_out", bucket < HELD_OUT_TENTHS)
    return (
        tagged.where(~F.col("_held_out")).drop("_held_out"),
        tagged.where(F.col("_held_out")).drop("_held_out"),
    )


def duration_pipeline(max_iter: int = 20, max_depth: int = 5) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol=LABEL,
        maxIter=max_iter,
        maxDepth=max_depth,
        maxBins=64,
        minInstancesPerNode=50,
        seed=7,
    )
    return Pipeline(stages=[assembler, gbt])


def _metrics(scored: DataFrame, split: str, baseline: float) -> DataFrame:
    err = F.col("prediction") - F.col(LABEL)
    return scored.agg(
        F.lit(split).alias("split"),
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.avg(err * err) / F.var_pop(LABEL)).alias("r2"),
        F.sqrt(F.avg((F.col(LABEL) - F.lit(baseline)) ** 2)).alias("baseline_rmse"),
    )


def _with_paces(trips: DataFrame, train: DataFrame, minutes: float, miles: float) -> DataFrame:
    """``trips`` with the pace of both locations; one unseen in ``train`` has the overall pace."""
    for location, name in LOCATIONS.items():
        pace = (F.sum(LABEL) + PRIOR_TRIPS * minutes) / (F.sum("trip_distance") + PRIOR_TRIPS * miles)
        paces = train.where(F.col(location).isNotNull()).groupBy(location).agg(pace.alias(name))
        trips = trips.join(paces, location, "left").fillna({name: minutes / miles})
    return trips


def train_and_score(clean: DataFrame, max_iter: int = 20, max_depth: int = 5, max_trips: int = MAX_TRAINING_TRIPS) -> DataFrame:
    """Fit on the training trips; one row of error measures per split.

    Beyond ``max_trips`` training trips, the trees are grown on a random sample
    of about that size. The paces and both rows of measures cover all trips.
    ``baseline_rmse`` is the error of always predicting the training mean,
    the bar the model has to clear.
    """
    cols = [*PLAIN, *LOCATIONS, LABEL]
    train, test = split_trips(clean.select(*cols))
    n, minutes, miles = train.agg(F.count(F.lit(1)), F.avg(LABEL), F.avg("trip_distance")).first()
    train_paced, test_paced = (_with_paces(part, train, minutes, miles) for part in (train, test))
    grown_on = train_paced.sample(max_trips / n, seed=7) if n > max_trips else train_paced
    grown_on = grown_on.checkpoint(eager=True)
    model = duration_pipeline(max_iter, max_depth).fit(grown_on)
    return _metrics(model.transform(train_paced), "train", minutes).unionByName(
        _metrics(model.transform(test_paced), "held_out", minutes)
    ).checkpoint(eager=True)
