"""Range joins between points in time and half-open periods with the same key.

Joining on the key and then filtering compares each of a key's points with all of its periods,
which is prohibitively slow for a hot key. These operators use equi-joins on time bins instead.
Time is a bigint in any unit, such as days or microseconds, and a DataFrame of periods has the
columns ``period_start`` and ``period_end``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.running import running_sum
from tillhouse.operators.skew import skew_join
from tillhouse.runtime import materialize, union_by_name

# Bounds of the time range: 18,000 years either side of 1970 when time is in microseconds.
MIN_TIME = -(2**59)
MAX_TIME = 2**59

# Keys with at most this many periods skip binning and are compared with every period directly.
SMALL_PERIOD_COUNT = 64
_TIME_RANGE_BITS = 63


def with_period(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Add the half-open period ``[start, end)`` to each row, treating null as unbounded.

    Rows with an empty period are dropped, since no point can fall within them.
    """
    bounds = {
        "period_start": F.coalesce(start, F.lit(MIN_TIME)),
        "period_end": F.coalesce(end, F.lit(MAX_TIME)),
    }
    return df.withColumns(bounds).filter("period_start < period_end")


def join_periods(
    points_df: DataFrame, periods_df: DataFrame, key: str, event_time: Column
) -> DataFrame:
    """Join each point to every period with the same key that contains ``event_time``."""
    return _grid_range_join(points_df, periods_df, key, event_time, "inner").drop(
        "_grid", "period_start", "period_end"
    )


def lookup_as_of(
    points_df: DataFrame, timeline_df: DataFrame, key: str, event_time: Column
) -> DataFrame:
    """Add to each point its key's values as of ``event_time``, or nulls if there are none.

    Each key's periods in ``timeline_df`` must cover the full time range without gaps or overlaps,
    as those from ``build_daily_timeline`` and ``flatten_periods`` do. Every point is then returned
    exactly once.
    """
    joined_df = _grid_range_join(
        points_df, timeline_df, key, F.coalesce(event_time, F.lit(MIN_TIME)), "left"
    )
    is_match_or_unknown_key = (
        F.col("period_start").isNotNull() | F.col("_grid").isNull()
    )
    return joined_df.filter(is_match_or_unknown_key).drop(
        "_grid", "period_start", "period_end"
    )


def build_daily_timeline(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Build a timeline in epoch days where each row is valid until the next row for its key.

    The input must have one row per key and date, so the number of dates bounds the window size.
    """
    start = F.unix_date(date_col)
    window = Window.partitionBy(key).orderBy(date_col)
    windowed_df = df.withColumns(
        {"_previous": F.lag(start).over(window), "_next": F.lead(start).over(window)}
    )
    # A key's first row also emits a null-valued period covering the time before it.
    value_flags = F.when(F.isnull("_previous"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    has_values = F.col("_holds")
    periods_df = with_period(
        windowed_df.withColumn("_holds", F.explode(value_flags)),
        F.when(has_values, start),
        F.when(has_values, F.col("_next")).otherwise(start),
    )
    value_exprs = (
        F.when(has_values, F.col(name)).alias(name)
        for name in df.columns
        if name != key
    )
    return materialize(
        periods_df.select(key, "period_start", "period_end", *value_exprs)
    )


def flatten_periods(periods_df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Flatten periods into a timeline, taking the minimum ``value_col`` where they overlap.

    Periods may overlap, nest and repeat; gaps get a null value. Each key's period boundaries are
    numbered, which splits its time range into slots. As in a segment tree, each period is decomposed
    into a few aligned blocks of slots, and each slot is joined to the blocks that contain it.
    A key with n periods therefore produces O(n log n) rows regardless of overlap.
    """
    bound_cols = ["period_start", "period_end"]
    grouped_periods = periods_df.filter(F.col(key).isNotNull()).groupBy(
        key, *bound_cols
    )
    boundaries_df = grouped_periods.agg(F.min(value_col).alias(value_col)).withColumn(
        "_at", F.explode(F.array(*bound_cols))
    )
    boundaries_df = running_sum(
        boundaries_df, [key], ["_at", *bound_cols], F.lit(1), "_slot"
    )

    slot_ranges_df = boundaries_df.groupBy(key, *bound_cols, value_col).agg(
        F.min("_slot").alias("_first"), F.max("_slot").alias("_beyond")
    )
    blocks_df = (
        slot_ranges_df.select(
            key,
            value_col,
            F.explode(_blocks_covering_range("_first", "_beyond")).alias("_block"),
        )
        .groupBy(key, "_block")
        .agg(F.min(value_col).alias(value_col))
    )
    slot_starts_df = boundaries_df.select(
        key,
        "_slot",
        F.col("_at").alias("_from"),
        F.explode(_blocks_containing_slot("_slot")).alias("_block"),
    )
    slot_starts_df = skew_join(slot_starts_df, blocks_df, [key, "_block"], "left")
    slot_ends_df = boundaries_df.select(
        key, (F.col("_slot") - 1).alias("_slot"), F.col("_at").alias("_to")
    )
    slots_df = (
        union_by_name([slot_starts_df, slot_ends_df])
        .groupBy(key, "_slot")
        .agg(*(F.min(name).alias(name) for name in ("_from", "_to", value_col)))
    )
    return materialize(
        with_period(slots_df, F.col("_from"), F.col("_to")).select(
            key, *bound_cols, value_col
        )
    )


def _grid_range_join(
    points_df: DataFrame, periods_df: DataFrame, key: str, event_time: Column, how: str
) -> DataFrame:
    """Range-join points to periods using grids whose cell sizes are powers of 16.

    Each period is assigned to the finest grid whose cells are longer than the period, where it
    spans at most two cells and shares them with few non-overlapping periods. Each point probes one
    cell in every grid that its key uses.
    """
    period_bits = F.length(F.hex(F.col("period_end") - F.col("period_start"))) * 4
    grids_df = periods_df.groupBy(key).agg(
        F.when(F.count("*") > SMALL_PERIOD_COUNT, F.collect_set(period_bits))
        .otherwise(F.array(F.lit(_TIME_RANGE_BITS)))
        .alias("_sizes")
    )
    cell_bits = F.when(F.array_contains("_sizes", period_bits), period_bits).otherwise(
        _TIME_RANGE_BITS
    )
    first_cell = _shift_right(F.col("period_start"), F.col("_bits"))
    last_cell = _shift_right(F.col("period_end") - 1, F.col("_bits"))
    cells_df = (
        skew_join(periods_df, grids_df, key)
        .withColumn("_bits", cell_bits)
        .withColumn("_cell", F.explode(F.sequence(first_cell, last_cell)))
        .withColumnRenamed(key, "_key")
        .drop("_sizes")
    )
    probes_df = (
        skew_join(
            points_df.withColumn("_at", event_time.cast("bigint")), grids_df, key, how
        )
        .withColumn("_grid", F.explode_outer("_sizes"))
        .drop("_sizes")
    )
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (F.col("_grid") == F.col("_bits"))
        & (_shift_right(F.col("_at"), F.col("_grid")) == F.col("_cell"))
        & F.expr("period_start <= _at AND _at < period_end")
    )
    return probes_df.join(cells_df, join_condition, how).drop(
        "_at", "_key", "_bits", "_cell"
    )


def _blocks_covering_range(start_col: str, end_col: str) -> Column:
    """Return the minimal set of aligned blocks covering the slot range ``[start_col, end_col)``."""

    def get_blocks_at_level(level: Column) -> Column:
        left = _shift_right(F.col(start_col) - 1, level) + 1
        right = _shift_right(F.col(end_col), level)
        return F.array(
            F.when((left < right) & (left % 2 == 1), _block(level, left)),
            F.when((left < right) & (right % 2 == 1), _block(level, right - 1)),
        )

    return F.array_compact(
        F.flatten(
            F.transform(
                _bit_positions(F.col(end_col) - F.col(start_col)), get_blocks_at_level
            )
        )
    )


def _blocks_containing_slot(slot_col: str) -> Column:
    """Return the blocks containing a slot, except those starting at slot 0, which no period covers."""
    return F.transform(
        _bit_positions(F.col(slot_col)),
        lambda level: _block(level, _shift_right(F.col(slot_col), level)),
    )


def _block(level: Column, index: Column) -> Column:
    return F.struct(level.alias("level"), index.alias("index"))


def _bit_positions(positive_int: Column) -> Column:
    return F.sequence(F.lit(0), F.length(F.bin(positive_int)) - 1)


def _shift_right(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value, num_bits)
