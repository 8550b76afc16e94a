"""Filter predicates for position reports, as SQL strings for ``where``.

They are plain comparisons, so Spark pushes them down to the Parquet scan. Nulls never match.
"""

from milepost.road import (
    ENTRY_LANE,
    EXIT_LANE,
    ROAD_LENGTH_FEET,
    NUM_SEGMENTS,
    MAX_SPEED,
)

IN_TRAVEL_LANE = f"lane BETWEEN {ENTRY_LANE + 1} AND {EXIT_LANE - 1}"
ON_ENTRY_RAMP = f"lane = {ENTRY_LANE}"
ON_EXIT_RAMP = f"lane = {EXIT_LANE}"
ON_RAMP = f"lane IN ({ENTRY_LANE}, {EXIT_LANE})"
VALID_DIRECTION = "dir IN (0, 1)"
VALID_SPEED = f"spd BETWEEN 0 AND {MAX_SPEED}"
VALID_SEGMENT = f"seg BETWEEN 0 AND {NUM_SEGMENTS - 1}"
VALID_POSITION = f"pos BETWEEN 0 AND {ROAD_LENGTH_FEET - 1}"
# Unix times between 1938 and 2096, which any tool can display as a date.
VALID_DATE = "time_s BETWEEN -1000000000 AND 4000000000"


def all_of(*conditions: str) -> str:
    """Combine the conditions with AND."""
    return " AND ".join(f"({condition})" for condition in conditions)


def any_of(*conditions: str) -> str:
    """Combine the conditions with OR."""
    return " OR ".join(f"({condition})" for condition in conditions)


def all_not_null(*columns: str) -> str:
    """Match rows where all the given columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def in_lane(lane: int) -> str:
    """Match reports from the given lane."""
    return f"lane = {lane:d}"


def in_direction(direction: int) -> str:
    """Match reports with the given direction of travel."""
    return f"dir = {direction:d}"


def in_segment(segment: int) -> str:
    """Match reports from the given segment."""
    return f"seg = {segment:d}"


def in_segments(start_segment: int, end_segment: int) -> str:
    """Match reports in the inclusive segment range. A reversed range matches nothing."""
    return f"seg BETWEEN {start_segment:d} AND {end_segment:d}"


def faster_than(speed_limit: int) -> str:
    """Match rows whose ``avg_speed`` is strictly above the limit."""
    return f"avg_speed > {speed_limit:d}"


def is_valid_traffic_report(*required_columns: str) -> str:
    """Match travel-lane reports with a valid speed and non-null ``required_columns``."""
    return all_of(IN_TRAVEL_LANE, VALID_SPEED, all_not_null(*required_columns))


# A travel-lane report with non-null keys and a valid speed, direction and segment.
VALID_ROAD_REPORT = all_of(
    is_valid_traffic_report("time_s", "vid", "xway"), VALID_DIRECTION, VALID_SEGMENT
)
