"""Split reports from cloned and factory-default ids into per-vehicle tracks.

A device reports at a fixed interval, so its speed predicts its next position. Each report is
linked to the earlier report that best predicts it, and each chain of links forms a track. Matches
are found by sorting on position within each road and timestamp, which avoids a pairwise self-join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import (
    ON_ENTRY_RAMP,
    VALID_DIRECTION,
    VALID_POSITION,
    VALID_SPEED,
    all_of,
    all_not_null,
)
from milepost.operators.chains import find_chain_heads
from milepost.operators.joins import join_lookup
from milepost.operators.windows import aggregate_windows
from milepost.parameters import require_positive
from milepost.road import EASTBOUND, FEET_PER_MILE, HOUR, REPORT_INTERVAL, MAX_SPEED
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_reports

_VEHICLE_ROAD_KEYS = ("vid", "xway", "dir")
_FEET_PER_MPH = FEET_PER_MILE * REPORT_INTERVAL // HOUR
_HAS_VALID_LOCATION = all_of(
    all_not_null("time_s", *_VEHICLE_ROAD_KEYS), VALID_DIRECTION, VALID_POSITION
)
_VALID_SPEED_OR_NULL = f"IF({VALID_SPEED}, spd, NULL)"


def find_shared_ids(reports: DataFrame, min_clashes: int = 1) -> DataFrame:
    """Find ids with conflicting reports in at least ``min_clashes`` reporting intervals.

    A single device may conflict once when its clock is adjusted; splitting it into tracks is
    harmless.
    """
    conflict_agg = alias_columns(
        clash="min(time_s) != max(time_s) OR min(pos) != max(pos)"
    )
    keyed_reports = reports.where(all_not_null("vid", "time_s"))
    conflicts = aggregate_windows(
        keyed_reports, REPORT_INTERVAL, ["vid"], conflict_agg
    ).where("clash")
    return (
        conflicts.groupBy("vid")
        .count()
        .where(F.col("count") >= min_clashes)
        .select("vid")
    )


def assign_tracks(
    reports: DataFrame, tolerance_mph: int = 30, max_steps: int = 3
) -> DataFrame:
    """Deduplicate reports into observations and give each vehicle's observations a ``track`` id.

    A link may span up to ``max_steps`` intervals, to allow for missing reports, and its implied
    speed may differ from the reported speed by up to ``tolerance_mph``. A new track starts on an
    entry ramp or another expressway. Reports without a timestamp or a valid location are dropped.
    """
    require_positive(tolerance_mph=tolerance_mph, max_steps=max_steps)
    # The generated node ids are non-deterministic; materializing keeps them stable downstream.
    observations = materialize(
        reports.where(_HAS_VALID_LOCATION)
        .groupBy(*_VEHICLE_ROAD_KEYS, "time_s", "pos")
        .agg(
            *alias_columns(
                n_reports="count(*)",
                n_speeds=f"count({_VALID_SPEED_OR_NULL})",
                speed_sum=f"sum({_VALID_SPEED_OR_NULL})",
                enters=f"bool_or({ON_ENTRY_RAMP}) IS TRUE",
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    # Select the best parent per observation, then keep only the best child per parent.
    parents = (
        _select_best_predictions(observations, tolerance_mph, max_steps)
        .groupBy("parent")
        .agg(*alias_columns(node="min(struct(steps, miss, pos, node)).node"))
    )
    heads = find_chain_heads(observations.select("node").join(parents, "node", "left"))
    return (
        observations.join(heads, "node")
        .drop("node", "enters")
        .withColumnRenamed("head", "track")
    )


def _select_best_predictions(
    observations: DataFrame, tolerance_mph: int, max_steps: int
) -> DataFrame:
    """Select each observation's most recent, then closest, prediction within tolerance, if any."""
    speed = f"coalesce(try_divide(speed_sum, n_speeds), {MAX_SPEED // 2})"
    displacement = f"IF(dir = {EASTBOUND}, 1, -1) * steps * {speed} * {_FEET_PER_MPH}"
    predictions = observations.selectExpr(
        "*", f"explode(sequence(1, {max_steps})) AS steps"
    ).selectExpr(
        *_VEHICLE_ROAD_KEYS,
        "steps",
        "pos AS from_pos",
        "node AS parent",
        f"try_add(time_s, steps * {REPORT_INTERVAL}) AS time_s",
        f"bigint(pos + {displacement}) AS pos",
    )
    child_candidates = observations.where("NOT enters").select(
        *_VEHICLE_ROAD_KEYS, "time_s", "pos", "node"
    )
    position_window = Window.partitionBy(*_VEHICLE_ROAD_KEYS, "time_s").orderBy(
        "pos", "steps", "from_pos"
    )
    prediction = "struct(steps, pos, from_pos, parent)"
    nearest = [
        F.expr(
            f"{offset_fn}(IF(steps = {steps}, {prediction}, NULL)) IGNORE NULLS"
        ).over(position_window)
        for steps in range(1, max_steps + 1)
        for offset_fn in ("lag", "lead")
    ]
    links = "transform(nearest, f -> (f.steps, abs(f.pos - pos) AS miss, f.from_pos, f.parent))"
    within_tolerance = f"link.miss <= link.steps * {tolerance_mph * _FEET_PER_MPH}"
    return (
        child_candidates.unionByName(predictions, allowMissingColumns=True)
        .select("node", "pos", F.array(*nearest).alias("nearest"))
        .where(all_not_null("node"))
        .selectExpr(
            "node",
            "pos",
            f"sort_array(filter({links}, link -> {within_tolerance})) AS links",
        )
        .selectExpr("node", "pos", "inline(slice(links, 1, 1))")
    )


def split_shared_ids(reports: DataFrame, min_clashes: int = 1) -> DataFrame:
    """Return one row per track of a shared id, with its endpoints, report count and mean speed.

    Reports without a timestamp or a valid location are aggregated into one extra row per id, with
    null road and endpoint columns and ``is_track`` set to false. ``n_reports`` therefore sums to
    the total report count of the shared ids.
    """
    shared_id_reports = join_lookup(
        reports, materialize(find_shared_ids(reports, min_clashes)), ["vid"]
    )
    unassigned = (
        shared_id_reports.where(f"({_HAS_VALID_LOCATION}) IS NOT TRUE")
        .groupBy("vid")
        .agg(
            *alias_columns(
                n_reports="count(*)",
                avg_speed=f"avg({_VALID_SPEED_OR_NULL})",
                is_track="false",
            )
        )
    )
    return (
        assign_tracks(shared_id_reports)
        .groupBy(*_VEHICLE_ROAD_KEYS, "track")
        .agg(
            *alias_columns(
                start_s="min(time_s)",
                start_pos="min_by(pos, time_s)",
                end_s="max(time_s)",
                end_pos="max_by(pos, time_s)",
                n_reports="sum(n_reports)",
                avg_speed="try_divide(sum(speed_sum), sum(n_speeds))",
                is_track="true",
            )
        )
        .drop("track")
        .unionByName(unassigned, allowMissingColumns=True)
    )


def untangle_shared_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-vehicle tracks for the shared ids in the live feed."""
    return split_shared_ids(read_reports(spark, data_dir))
