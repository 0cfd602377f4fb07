"""Read tables by load date."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.filesystem import Folder
from tillhouse.runtime import (
    configure,
    with_literal_columns,
    create_small_dataframe,
    union_by_name,
)
from tillhouse.schemas import InputTable
from tillhouse.sources.tables import DatedTable


@dataclass(frozen=True)
class Loads:
    """A table's load dates (``dt``) in ascending order, with a reader for any subset of them.

    ``among`` returns the rows for the given dates. The dates are known up front, so every date
    filter uses literals and Spark can prune partitions and row groups before planning a join.

    ``origin`` identifies the source, and ``is_live`` indicates that reading it makes requests.
    ``account`` returns ``row_counts`` for the given dates, if the source has them without a scan.
    """

    dates: tuple[date, ...]
    among: Callable[[Sequence[date]], DataFrame]
    origin: str = ""
    is_live: bool = False
    account: Callable[[Sequence[date]], DataFrame] | None = None

    @classmethod
    def of_frame(cls, df: DataFrame, dates: Iterable[date]) -> "Loads":
        """Create loads by filtering ``df`` on ``dt``. It must have no rows outside ``dates``."""
        dates = tuple(sorted(dates))

        def filter_by_dates(selected_dates: Sequence[date]) -> DataFrame:
            selects_all = bool(selected_dates) and set(selected_dates) >= set(dates)
            return (
                df if selects_all else df.filter(F.col("dt").isin(list(selected_dates)))
            )

        return cls(dates, filter_by_dates)

    @classmethod
    def of_table(cls, table: DatedTable) -> "Loads":
        """Create loads from date partitions. Reading one never lists the files of the others."""
        return cls(tuple(table.dates()), table.read)

    @cached_property
    def rows(self) -> DataFrame:
        """The rows of all loads, including ``dt``."""
        return self.among(self.dates)

    @property
    def newest_date(self) -> date | None:
        """The latest load date, regardless of the current date."""
        return max(self.dates, default=None)

    @property
    def run_dates(self) -> tuple[date, ...]:
        """The dates to replay the table for. An empty table gets a single run, dated today."""
        return self.dates or (date.today(),)

    def date_as_of(self, cutoff: date) -> date | None:
        """Return the latest load date on or before ``cutoff``."""
        return max((dt for dt in self.dates if dt <= cutoff), default=None)

    def on(self, load_date: date | None) -> DataFrame:
        """Return the load for ``load_date``, without ``dt``; empty if there is no such load."""
        return self.among([load_date] if load_date in self.dates else []).drop("dt")

    def newest(self) -> DataFrame:
        """Return the latest load, without ``dt``."""
        return self.on(self.newest_date)

    def as_of(self, cutoff: date) -> DataFrame:
        """Return the latest load on or before ``cutoff``, without ``dt``."""
        return self.on(self.date_as_of(cutoff))

    def until(self, cutoff: date) -> "Loads":
        """Return all loads on or before ``cutoff``."""
        return Loads(tuple(dt for dt in self.dates if dt <= cutoff), self.among)

    def successions(self) -> DataFrame:
        """Return consecutive load date pairs (previous_dt, dt); small enough to broadcast."""
        pairs = list(zip(self.dates, self.dates[1:]))
        return create_small_dataframe(
            self.rows.sparkSession, pairs, "previous_dt date, dt date"
        )


def read_table(spark: SparkSession, data_dir: str, table: InputTable) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared schema."""
    reader = configure(spark).read.schema(table.schema)
    return reader.parquet(f"{data_dir}/{table.file_name}")


def read_loads(spark: SparkSession, data_dir: str, *tables: InputTable) -> list[Loads]:
    """Open the given tables and discover their load dates.

    Partitioned tables get their dates from partition directory names. Unpartitioned tables share
    a single scan of their ``dt`` columns, which returns one row per table and date.
    """
    root = Folder(configure(spark), data_dir)
    loads = {
        table: Loads.of_table(DatedTable(root / table.file_name, table.schema))
        for table in tables
    }
    unpartitioned = {
        table: read_table(spark, data_dir, table)
        for table in tables
        if not loads[table].dates
    }
    if unpartitioned:
        table_dates = union_by_name(
            with_literal_columns(df.select("dt"), name=table.name)
            for table, df in unpartitioned.items()
        )
        table_dates = table_dates.distinct().collect()
        for table, df in unpartitioned.items():
            loads[table] = Loads.of_frame(
                df, (dt for name, dt in table_dates if name == table.name)
            )
    return [loads[table] for table in tables]


def read_latest_loads(
    spark: SparkSession, data_dir: str, *tables: InputTable
) -> list[DataFrame]:
    """Read the latest load of each table. Load dates may differ between tables."""
    return [loads.newest() for loads in read_loads(spark, data_dir, *tables)]


def row_counts(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Count the rows for each of ``dates`` as ``reported_rows``, with 0 for empty dates.

    Collecting observed metrics during the write would avoid this single-column scan, but in Spark
    4.1 that leaves the session unable to apply Spark ML regression models.
    """
    zeros = create_small_dataframe(
        df.sparkSession, [(dt, 0) for dt in dates], "dt date, rows int"
    )
    ones = df.filter(F.col("dt").isin(list(dates))).select("dt", F.lit(1))
    return zeros.union(ones).groupBy("dt").agg(F.sum("rows").alias("reported_rows"))


def exclude_dates_in(df: DataFrame, preferred_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``dt`` does not appear in ``preferred_df``."""
    excluded_dates = [row.dt for row in preferred_df.select("dt").distinct().collect()]
    return df.filter(~F.col("dt").isin(excluded_dates))


def latest_date(*tables: Loads) -> date:
    """Return the latest load date across ``tables``, or today if they are all empty."""
    return max((dt for loads in tables for dt in loads.dates), default=date.today())
