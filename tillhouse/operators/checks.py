"""Data quality checks: find failing rows and compute a table's results with minimal scans."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import union_by_name

ERROR = "error"
WARN = "warn"

_RUN_DATE_COL = "_run_date"


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, with their ``row_count``."""
    return find_grain_violations(df.filter(F.col(column).isNotNull()), [column])


def find_grain_violations(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return duplicate ``grain`` values with their ``row_count``. Nulls are treated as equal."""
    return (
        df.groupBy(*grain).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows where any of ``columns`` is null, listing those in ``missing_columns``."""
    missing_columns = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in columns)
    )
    has_null = " OR ".join(f"`{name}` IS NULL" for name in columns)
    return df.filter(has_null).withColumn("missing_columns", missing_columns)


def find_unaccepted_values(
    df: DataFrame,
    column: str,
    accepted_values: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the non-null values not in ``accepted_values``, with their ``row_count``."""
    violations = df.filter(~F.col(column).isin(*accepted_values))
    return violations.groupBy(*group_by, column).agg(F.count("*").alias("row_count"))


class CheckResult(NamedTuple):
    """The result of one check on a model that had ``row_count`` rows on run date ``dt``."""

    model: str
    check_name: str
    severity: str
    failures: int
    row_count: int
    dt: date

    @property
    def blocks(self) -> bool:
        """Whether the check failed with error severity."""
        return self.failures > 0 and self.severity == ERROR


@dataclass(frozen=True)
class CustomCheck:
    """A custom data quality check.

    ``offenders`` takes a DataFrame and the name of a column it must group results by. It returns
    that column with either one row per failure, or aggregated rows with a ``failures`` count.
    """

    name: str
    offenders: Callable[[DataFrame, str], DataFrame]
    severity: str = ERROR


@dataclass(frozen=True)
class TableChecks:
    """The data quality checks declared for one model."""

    model: str
    unique: str | None = None
    not_null: tuple[str, ...] = ()
    rules: tuple[CustomCheck, ...] = ()

    def run(self, snapshots: Mapping[date, DataFrame]) -> list[CheckResult]:
        """Run all checks on the model's snapshot for each run date, in one Spark query."""
        dated_dfs = [
            df.withColumn(_RUN_DATE_COL, F.lit(run_date))
            for run_date, df in snapshots.items()
        ]
        return (
            self.run_on(union_by_name(dated_dfs), _RUN_DATE_COL, list(snapshots))
            if dated_dfs
            else []
        )

    def run_on(
        self, df: DataFrame, run_date_col: str, run_dates: Sequence[date]
    ) -> list[CheckResult]:
        """Like ``run``, for one DataFrame holding all snapshots, identified by ``run_date_col``."""
        if not (self.unique or self.not_null or self.rules):
            return []
        dated_df = df.withColumnRenamed(run_date_col, _RUN_DATE_COL)
        counts = union_by_name(
            [
                self._key_failures(dated_df),
                *(_failures(rule, dated_df) for rule in self.rules),
            ]
        )
        check_names = [
            name for name in counts.columns if name not in (_RUN_DATE_COL, "row_count")
        ]
        sums = (
            counts.groupBy(_RUN_DATE_COL)
            .agg(*(F.sum(name) for name in ["row_count", *check_names]))
            .fillna(0)
        )
        totals = dict.fromkeys(run_dates, (0,) * (len(check_names) + 1))
        totals.update({row[0]: row[1:] for row in sums.collect()})
        severities = {rule.name: rule.severity for rule in self.rules}
        return [
            CheckResult(
                self.model,
                name,
                severities.get(name, ERROR),
                failure_count,
                row_count,
                run_date,
            )
            for run_date, (row_count, *failure_counts) in totals.items()
            for name, failure_count in zip(check_names, failure_counts)
        ]

    def _key_failures(self, df: DataFrame) -> DataFrame:
        """Count rows, uniqueness failures and not-null failures in a single scan."""
        counts = [
            F.count_if(F.isnull(name)).alias(f"not_null_{name}")
            for name in self.not_null
        ]
        if self.unique:
            counts.append(
                (F.count(self.unique) > 1).cast("int").alias(f"unique_{self.unique}")
            )
        keys = [self.unique] if self.unique else []
        return (
            df.groupBy(_RUN_DATE_COL, *keys)
            .agg(F.count("*").alias("row_count"), *counts)
            .drop(*keys)
        )


def _failures(rule: CustomCheck, df: DataFrame) -> DataFrame:
    violations = rule.offenders(df, _RUN_DATE_COL)
    failure_count = F.col("failures") if "failures" in violations.columns else F.lit(1)
    return violations.select(_RUN_DATE_COL, failure_count.alias(rule.name))
