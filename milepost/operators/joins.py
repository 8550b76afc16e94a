"""Skew-tolerant joins for large inputs with a few hot keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.tallies import Measure, AggregateSpec

# A lookup row holds a few numbers or a name, so this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Maximum replication factor of the small side in salted, range and cross joins, respectively.
_NUM_SALTS = 64
_NUM_SLOTS = 32
_NUM_BLOCKS = 32
# Number of shards per group for partial aggregation; no rows are replicated.
_NUM_SHARDS = 1_024


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large table or a stream to a narrow, usually small lookup table.

    The lookup table is counted first. Up to ``broadcast_rows`` rows, it is broadcast to avoid
    shuffling the large side. Otherwise both sides are shuffled, with each join key salted to
    spread it over many tasks.
    """
    if lookup_df.count() <= broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(on), how)
    # Hashing the partition id spreads exact duplicates. Salts are stable across task retries.
    salted = df.selectExpr(
        "*", f"pmod(hash(spark_partition_id(), *), {_NUM_SALTS}) AS salt"
    )
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt"
    )
    return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")


def semi_join(
    df: DataFrame, keys_df: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df`` on all of its columns.

    Up to ``broadcast_rows`` distinct keys are broadcast, so unmatched rows are dropped without a
    shuffle. Otherwise both sides are shuffled, and adaptive query execution splits skewed keys.
    """
    distinct_keys = keys_df.distinct()
    lookup_df = (
        F.broadcast(distinct_keys)
        if distinct_keys.count() <= broadcast_rows
        else distinct_keys
    )
    return df.join(lookup_df, keys_df.columns, "left_semi")


def join_ranges(
    df: DataFrame, ranges: DataFrame, on: Sequence[str], position_col: str, step: int
) -> DataFrame:
    """Join each row to the ranges where ``position_col`` is within ``low`` to ``high``, inclusive.

    Positions are binned by ``step``, modulo a fixed number of slots, and each range is replicated
    to the slots it covers. This gives an equi-join that compares a row with few of its key's
    ranges, while even the widest range has at most one copy per slot. A reversed range is empty.
    """
    max_slot_offset = (
        f"least(try_subtract(high div {step}, low div {step}), {_NUM_SLOTS - 1})"
    )
    binned_ranges = (
        ranges.where("low <= high")
        .selectExpr("*", f"explode(sequence(0, {max_slot_offset})) AS slot")
        .withColumn(
            "slot", F.expr(f"pmod(low div {step} % {_NUM_SLOTS} + slot, {_NUM_SLOTS})")
        )
    )
    binned_rows = df.withColumn(
        "slot", F.expr(f"pmod({position_col} div {step}, {_NUM_SLOTS})")
    )
    joined = join_lookup(binned_rows, binned_ranges, [*on, "slot"])
    return joined.where(f"{position_col} BETWEEN low AND high").drop(
        "slot", "low", "high"
    )


def with_group_measures(
    df: DataFrame, keys: Sequence[str], spread_by: str, **measures: Measure
) -> DataFrame:
    """Add each measure, aggregated over all rows with the same keys. Keys must not be null.

    A window function would send a skewed group to a single task. Instead, each group is salted by
    the ``spread_by`` column and aggregated per shard, and each shard is joined to the group result.
    """
    salted = df.selectExpr("*", f"pmod(hash({spread_by}), {_NUM_SHARDS}) AS salt")
    group_window = Window.partitionBy(*keys)
    group_aggs = {
        name: F.expr(f"{func}({name})").over(group_window)
        for name, (func, _) in measures.items()
    }
    partials = salted.groupBy(*keys, "salt").agg(
        *AggregateSpec(**measures).aggregates()
    )
    return salted.join(partials.withColumns(group_aggs), [*keys, "salt"]).drop("salt")


def find_new_records(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key not in ``existing_df``, with the minimum of every other column.

    Null keys compare equal. Unlike an anti-join, this single aggregation deduplicates both sides
    before the shuffle and needs no sort.
    """
    value_aggs = [F.min(name).alias(name) for name in df.columns if name not in keys]
    existing_keys = existing_df.select(*keys, F.lit(True).alias("is_seen"))
    return (
        df.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("is_seen").alias("is_seen"), *value_aggs)
        .where("is_seen IS NULL")
        .drop("is_seen")
    )


def cross_join_labels(row_labels: DataFrame, column_labels: DataFrame) -> DataFrame:
    """Return the Cartesian product of a report's row labels and column labels.

    Both inputs must be distinct labels, such as expressways or hours, never raw rows. The first
    is hashed into blocks that are joined separately, so neither input has to fit in memory.
    """
    bucketed = row_labels.selectExpr("*", f"pmod(hash(*), {_NUM_BLOCKS}) AS block")
    replicated = column_labels.selectExpr(
        "*", f"explode(sequence(0, {_NUM_BLOCKS - 1})) AS block"
    )
    return bucketed.join(replicated.hint("merge"), "block").drop("block")
