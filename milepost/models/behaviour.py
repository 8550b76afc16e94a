"""Models of vehicle class, driving style and speeding risk based on speed and lane usage."""

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns, records, as_decimal
from milepost.functions.predicates import is_valid_traffic_report, all_not_null
from milepost.functions.times import floor_to
from milepost.functions.vehicles import normalize_vehicle_class
from milepost.models.fitting import (
    DEFAULT_CUTOFF,
    assemble_features,
    fit_logistic_regression,
    round_for_reproducibility,
)
from milepost.operators.tallies import AggregateSpec
from milepost.operators.windows import aggregate_windows
from milepost.parameters import (
    CENTRE_SPEED_CHECK,
    SpeedCheck,
    require_multiple,
    require_positive,
)
from milepost.plans.standard import stretch_predicate
from milepost.road import DAY
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_reports, read_table

# At or above this speed a vehicle is in free flow rather than limited by congestion.
_CRUISING_SPEED = 40
# Integer sums over travel-lane reports, whose speed is in the ``pace`` column.
_PROFILE_AGG = AggregateSpec(
    n=("sum", "int(pace IS NOT NULL)"),
    speed_sum=("sum", "pace"),
    square_sum=("sum", "pace * pace"),
    n_cruising=("sum", f"int(pace >= {_CRUISING_SPEED})"),
    cruising_sum=("sum", f"IF(pace >= {_CRUISING_SPEED}, pace, 0)"),
    n_lane1=("sum", "int(pace IS NOT NULL AND lane = 1)"),
    n_lane3=("sum", "int(pace IS NOT NULL AND lane = 3)"),
)
_STYLE_FEATURES = {
    "avg_speed": "speed_sum / n",
    "sd_speed": f"sqrt({as_decimal('n')} * square_sum - {as_decimal('speed_sum')} * speed_sum) / n",
    "lane1_share": "n_lane1 / n",
    "lane3_share": "n_lane3 / n",
}
_PROFILE_FEATURES = _STYLE_FEATURES | {
    "cruising_speed": f"(cruising_sum + {_CRUISING_SPEED}) / (n_cruising + 1)"
}
_VEHICLES_PER_TASK = 500_000


def _with_pace(reports: DataFrame) -> DataFrame:
    return reports.selectExpr(
        "*", f"IF({is_valid_traffic_report('vid')}, spd, NULL) AS pace"
    )


def profile_vehicles(reports: DataFrame) -> DataFrame:
    """Compute speed and lane usage features for each vehicle seen in a travel lane."""
    traffic = _with_pace(reports.where(is_valid_traffic_report("vid")))
    return (
        traffic.groupBy("vid")
        .agg(*_PROFILE_AGG.aggregates())
        .select("vid", *alias_columns(**_PROFILE_FEATURES))
    )


def predict_vehicle_classes(
    profiles: DataFrame, vehicles: DataFrame, held_out: Column
) -> DataFrame:
    """Return a ``predicted_class`` for every profile, using the registry's classes as labels.

    ``held_out`` vehicles are excluded from training so they can be used for evaluation. Gaussian
    naive Bayes trains in a single pass and is robust to the label noise in the registry.
    """
    dataset = materialize(
        profiles.join(vehicles, "vid", "left").select(
            "vid",
            *alias_columns(label=normalize_vehicle_class(), held_out=held_out),
            assemble_features(list(_PROFILE_FEATURES)),
        )
    )
    train_df = dataset.where("label IS NOT NULL AND NOT held_out")
    indexer = StringIndexer(inputCol="label", outputCol="class_no").fit(train_df)
    if len(indexer.labels) < 2:
        only_class = F.lit(next(iter(indexer.labels), None)).cast("string")
        predictions = dataset.withColumn("predicted_class", only_class)
    else:
        estimator = NaiveBayes(modelType="gaussian", labelCol="class_no")
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted_class"
        )
        indexed_predictions = estimator.fit(indexer.transform(train_df)).transform(
            dataset
        )
        predictions = label_converter.setLabels(indexer.labels).transform(
            indexed_predictions
        )
    return predictions.select("vid", "label", "held_out", "predicted_class")


def cluster_profiles(profiles: DataFrame, styles: int = 4, seed: int = 1) -> DataFrame:
    """Assign each profile a ``style`` by k-means on standardised features; style 0 is slowest."""
    require_positive(styles=styles)
    profiles = materialize(profiles.select("vid", *_STYLE_FEATURES))
    stat_exprs = (
        f"array(avg({feature}), stddev_pop({feature}))" for feature in _STYLE_FEATURES
    )
    n_vehicles, *feature_stats = profiles.selectExpr("count(*)", *stat_exprs).first()
    standardised = [
        (F.col(feature) - round_for_reproducibility(mean))
        / round_for_reproducibility(stddev)
        for feature, (mean, stddev) in zip(_STYLE_FEATURES, feature_stats)
        if n_vehicles and stddev > 1e-12
    ]
    if not standardised or styles == 1:
        return profiles.selectExpr("*", "0L AS style")
    # Initial centroids are sampled by position, so partitions and row order must be deterministic.
    n_partitions = 8 + n_vehicles // _VEHICLES_PER_TASK
    partitioned = profiles.repartition(n_partitions, "vid").sortWithinPartitions("vid")
    estimator = KMeans(k=styles, seed=seed, maxIter=50, tol=0.01)
    model = estimator.fit(partitioned.select(assemble_features(standardised)))
    style = _nearest_centroid(
        standardised, sorted(centroid.tolist() for centroid in model.clusterCenters())
    )
    return profiles.withColumn("style", style)


def _nearest_centroid(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the index of the centroid nearest to ``point``."""
    candidates = records(
        {
            "distance": sum(
                (feature - round_for_reproducibility(coord)) ** 2
                for feature, coord in zip(point, centroid)
            ),
            "number": F.lit(index).cast("bigint"),
        }
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(candidates)["number"]


def score_speeders(reports: DataFrame, check: SpeedCheck, cutoff_s: int) -> DataFrame:
    """Predict each previously seen vehicle's probability of speeding on a stretch after the cutoff.

    ``cutoff_s`` must fall on midnight. Each earlier day on which a vehicle was checked is a
    training example: the features are its profile before that day and the label is whether it
    sped. Only vehicles checked after the cutoff are returned.
    """
    require_multiple(DAY, cutoff_s=cutoff_s)
    require_multiple(check.window_seconds, a_day=DAY)
    windows = aggregate_windows(
        _with_pace(reports.where(all_not_null("time_s", "vid", "spd"))),
        check.window_seconds,
        ["vid"],
        [
            *_PROFILE_AGG.aggregates(),
            *alias_columns(checked=f"avg(IF({stretch_predicate(check)}, spd, NULL))"),
        ],
    )
    day = F.least(floor_to("window_start", DAY), F.lit(cutoff_s)).alias("day")
    is_speeder = f"max(checked) > {check.speed_limit}"
    prior_days = (
        Window.partitionBy("vid")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_profiles = materialize(
        windows.groupBy("vid", day)
        .agg(
            *alias_columns(
                is_speeder=is_speeder,
                **{name: f"sum({name})" for name in _PROFILE_AGG.names},
            )
        )
        .withColumns(
            {name: F.sum(name).over(prior_days) for name in _PROFILE_AGG.names}
        )
        .where(all_not_null("is_speeder", "n"))
    )
    features = [
        "int(n = 0)",
        *(f"IF(n = 0, 0, {expr})" for expr in _PROFILE_FEATURES.values()),
    ]
    score = fit_logistic_regression(
        daily_profiles.where(F.col("day") < cutoff_s), features, "is_speeder"
    )
    test_df = daily_profiles.where(F.col("day") == cutoff_s)
    return test_df.select("vid", "is_speeder", score.alias("score"))


def classify_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the vehicles in the live feed, holding out every fifth id for evaluation."""
    profiles = profile_vehicles(read_reports(spark, data_dir))
    return predict_vehicle_classes(
        profiles, read_table(spark, data_dir, "vehicles"), F.col("vid") % 5 == 0
    )


def cluster_driving_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vehicles in the live feed into four driving styles."""
    return cluster_profiles(profile_vehicles(read_reports(spark, data_dir)))


def predict_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict speeding in the city centre from day four onward, training on the first three."""
    return score_speeders(
        read_reports(spark, data_dir), CENTRE_SPEED_CHECK, DEFAULT_CUTOFF
    )
