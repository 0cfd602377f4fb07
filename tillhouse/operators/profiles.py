"""Data profiling. Each profile scans the table once, regardless of the number of columns or keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tillhouse.functions.numbers import is_finite
from tillhouse.functions.text import digit_shape
from tillhouse.runtime import create_small_dataframe, union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Report min/max and row, null, exact distinct and suspect counts per column (``coluna``).

    Empty strings and numbers less than or equal to zero count as suspect.
    """

    def coalesce_by_type(source_type: type, target_type: str) -> Column:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, source_type)
        ]
        return F.coalesce(
            *(F.col(name).cast(target_type) for name in columns),
            F.lit(None).cast(target_type)
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_rows")).otherwise(0))

    non_null_flag = F.coalesce(
        *(F.when(F.col(name).isNotNull(), True) for name in df.columns)
    )
    value_counts_df = _count_key_values(df, [[name] for name in df.columns]).select(
        F.col("_key").alias("coluna"),
        "_rows",
        non_null_flag.alias("filled"),
        coalesce_by_type(StringType, "string").alias("text"),
        coalesce_by_type(NumericType, "double").alias("number"),
    )
    finite_number = F.when(is_finite(F.col("number")), F.col("number"))
    return value_counts_df.groupBy("coluna").agg(
        F.sum("_rows").alias("row_count"),
        count_rows_where(F.col("filled").isNull()).alias("null_count"),
        F.count("filled").alias("distinct_count"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
        F.min(finite_number).alias("min_number"),
        F.max(finite_number).alias("max_number"),
        count_rows_where(F.expr("text = '' OR number <= 0")).alias("suspect_count"),
    )


def profile_keys(df: DataFrame, candidate_keys: Sequence[Sequence[str]]) -> DataFrame:
    """Report uniqueness statistics per ``candidate`` key, treating null as a regular value."""
    return (
        _count_key_values(df, candidate_keys)
        .groupBy(F.col("_key").alias("candidate"))
        .agg(
            F.sum("_rows").alias("row_count"),
            F.count_if(F.col("_rows") > 0).alias("distinct_keys"),
            (F.sum("_rows") - F.count_if(F.col("_rows") > 0)).alias("surplus_rows"),
            F.max("_rows").alias("largest_group"),
        )
    )


def profile_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report the row count and minimum value per string column (``coluna``) and format (``shape``)."""
    values_df = df.unpivot([], list(columns), "coluna", "value").filter(
        "value IS NOT NULL"
    )
    return values_df.groupBy("coluna", digit_shape(F.col("value")).alias("shape")).agg(
        F.count("*").alias("row_count"), F.min("value").alias("example")
    )


def profile_casts(df: DataFrame, cast_exprs: Mapping[str, Column]) -> DataFrame:
    """Count null inputs, failed casts and successful casts per column (``coluna``)."""
    column_stats = [
        F.struct(
            F.lit(name).alias("coluna"),
            (F.count("*") - F.count(name)).alias("null_rows"),
            (F.count(name) - F.count(cast_expr)).alias("lost_rows"),
            F.count(cast_expr).alias("typed_rows"),
        )
        for name, cast_expr in cast_exprs.items()
    ]
    return df.agg(F.array(*column_stats).alias("reports")).select(
        F.inline_outer("reports")
    )


def profile_orphans(
    facts_df: DataFrame, master_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Report orphan row and ID counts, and fact and master ID ranges, per foreign key (``coluna``).

    ``master_dfs`` maps each foreign key to the table it references, which uses the same column name.
    """
    fact_ids_df = facts_df.unpivot([], list(master_dfs), "coluna", "id").withColumn(
        "uses", F.lit(1)
    )
    master_id_dfs = [
        master_df.select(
            F.lit(key).alias("coluna"),
            F.col(key).alias("id"),
            F.lit(1).alias("entries"),
        )
        for key, master_df in master_dfs.items()
    ]
    key_names_df = create_small_dataframe(
        facts_df.sparkSession, [(key,) for key in master_dfs], "coluna string"
    )
    id_counts_df = (
        union_by_name([fact_ids_df, *master_id_dfs, key_names_df])
        .groupBy("coluna", "id")
        .agg(F.count("uses").alias("uses"), (F.count("entries") > 0).alias("known"))
    )
    orphan_rows = F.sum(
        F.when(F.expr("id IS NULL OR NOT known"), F.col("uses")).otherwise(0)
    )
    fact_id = F.when(F.col("uses") > 0, F.col("id"))
    master_id = F.when(F.col("known"), F.col("id"))
    return id_counts_df.groupBy("coluna").agg(
        F.sum("uses").alias("row_count"),
        orphan_rows.alias("orphan_rows"),
        (F.count("id") - F.count(master_id)).alias("orphan_ids"),
        F.try_divide(orphan_rows * 100, F.sum("uses")).alias("orphan_pct"),
        F.min(fact_id).alias("fact_min"),
        F.max(fact_id).alias("fact_max"),
        F.min(master_id).alias("master_min"),
        F.max(master_id).alias("master_max"),
    )


def _count_key_values(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Count rows (``_rows``) for each value of each ``_key``. Columns outside the key are null.

    Each key also gets a zero-count row, so that it is still reported when the table is empty.
    """
    columns = list(dict.fromkeys(name for key in keys for name in key))
    labels = ["+".join(key) for key in keys]
    label_expr = F.lit(None)
    for key, label in zip(keys, labels):
        grouping_mask = "".join("0" if name in key else "1" for name in columns)
        label_expr = F.when(F.grouping_id() == int(grouping_mask, 2), label).otherwise(
            label_expr
        )
    counts_df = df.groupingSets(keys, *columns).agg(
        label_expr.alias("_key"), F.count("*").alias("_rows")
    )
    zero_counts_df = create_small_dataframe(
        df.sparkSession, [(label, 0) for label in labels], "_key string, _rows long"
    )
    return union_by_name([counts_df, zero_counts_df])
