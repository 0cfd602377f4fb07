"""Mix data sources to target weights, using only built-in Spark functions.

Each source gets a token budget, which it fills first with complete epochs. The remainder is a
weighted sample without replacement, following Efraimidis and Spirakis (2006): each document gets an
exponentially distributed sampling key divided by its quality weight, and the source's documents are
selected in key order until their cumulative size reaches the remaining budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.texts import word_count, words
from tillhouse.operators.running import running_sum
from tillhouse.runtime import materialize

BUDGET_RATIO = 1.5
MAX_EPOCHS = 2.0

_UNIFORM_BITS = 52


@dataclass(frozen=True, eq=False)
class SourceMixture:
    """Allocates a budget of ``budget_ratio`` times the corpus size across sources by ``weights``.

    ``weights`` contains the source column and ``weight``. Sources with a missing or non-positive
    weight are excluded, duplicate entries use the maximum weight, and null is a valid source. Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others.

    ``size`` defaults to the word count and ``quality`` to ``lexical_diversity``. A null or negative
    size counts as 0. Documents whose quality is null, NaN or not positive are sampled last.
    Documents are never truncated: one that crosses the budget boundary is included if at least half
    of it fits. Rows with the same id and text, including nulls, get the same sampling key; if the
    budget runs out among them, an arbitrary subset is selected to fill it. Null and empty texts have
    no words, other columns may have any name, and empty input produces empty output.
    """

    weights: DataFrame
    budget_ratio: float = BUDGET_RATIO
    max_epochs: float = MAX_EPOCHS
    size: Column | None = None
    quality: Column | None = None
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and source."""
        keyed_docs = materialize(self._drawn(docs, F.col(self.id_col)))
        return _with_copies(keyed_docs, self._quotas(keyed_docs)).select(
            F.col("row").alias(self.id_col),
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            F.col("source.name").alias(self.source_col),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row unchanged, repeated according to its ``copies`` in ``plan``.

        Sampling reduces to one cutoff key per source, so texts are not shuffled as long as the
        per-source table is small enough to broadcast.
        """
        keyed_docs = self._drawn(docs, F.struct("*"))
        with_copies = _with_copies(
            keyed_docs, self._quotas(materialize(keyed_docs.drop("row")))
        )
        repeats = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
        return with_copies.select("row", F.explode(repeats)).select("row.*")

    def _source(self) -> Column:
        """Wrap the source in a struct to make it a null-safe join key."""
        return F.struct(F.col(self.source_col).alias("name"))

    def _key(self) -> Column:
        row_hash = F.xxhash64(F.lit(self.seed), self.id_col, self.text_col)
        uniform = (
            F.shiftrightunsigned(row_hash, 64 - _UNIFORM_BITS) + 0.5
        ) / 2**_UNIFORM_BITS
        quality = (
            lexical_diversity(self.text_col) if self.quality is None else self.quality
        )
        return -F.log(uniform) / F.greatest(
            _fill_missing_with_zero(quality), F.lit(1e-100)
        )

    def _drawn(self, docs: DataFrame, payload: Column) -> DataFrame:
        """Compute each row's source, size and sampling key, passing ``payload`` through as ``row``."""
        size = word_count(self.text_col) if self.size is None else self.size
        return docs.select(
            payload.alias("row"),
            self._source().alias("source"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            self._key().alias("key"),
        )

    def _targets(self, keyed_docs: DataFrame) -> DataFrame:
        """Compute each source's size and token target. The windows process one row per source.

        Uses water-filling: sources reach their limits in order of limit / weight. For each source,
        assuming that all preceding ones are capped gives a level (tokens per unit of weight) for
        the rest. Repeatedly redistributing the excess converges to the maximum of these levels.
        """
        weights = self.weights.groupBy(self._source().alias("source"))
        sources = (
            keyed_docs.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(
                weights.agg(
                    F.max(_fill_missing_with_zero(F.col("weight"))).alias("weight")
                ),
                "source",
                "left",
            )
            .withColumn("weight", F.greatest("weight", F.lit(0.0)))
            .withColumn("limit", F.col("source_size") * float(self.max_epochs))
        )
        window = Window.orderBy(
            F.try_divide("limit", "weight").asc_nulls_last(), "source"
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        budget = F.sum("source_size").over(full_window) * float(self.budget_ratio)
        remaining_tokens = budget - _fill_missing_with_zero(
            F.sum("limit").over(preceding_window)
        )
        remaining_weight = F.sum("weight").over(full_window) - _fill_missing_with_zero(
            F.sum("weight").over(preceding_window)
        )
        levels = sources.withColumn(
            "level", F.try_divide(remaining_tokens, remaining_weight)
        )
        target = F.least(
            "limit",
            _fill_missing_with_zero(F.max("level").over(full_window)) * F.col("weight"),
        )
        return materialize(
            levels.select("source", "source_size", target.alias("target"))
        )

    def _quotas(self, keyed_docs: DataFrame) -> DataFrame:
        """Compute each source's size, target, complete ``epochs`` and last sampled key (``cutoff``).

        If only some of the rows tied at ``cutoff`` fit, ``room`` is their remaining token budget.
        """
        epochs = F.floor(_fill_missing_with_zero(F.try_divide("target", "source_size")))
        targets = self._targets(keyed_docs).withColumns(
            {"epochs": epochs, "rest": F.col("target") - epochs * F.col("source_size")}
        )
        # Aggregate ties first and range-partition the running sum, so no task gets a whole source.
        sizes_by_key = keyed_docs.groupBy("source", "key").agg(
            F.sum("size").alias("size"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
        )
        remaining_budget = F.expr(
            "CASE WHEN through - most / 2 > rest THEN rest - (through - size) END"
        )
        cutoffs = (
            running_sum(sizes_by_key, ["source"], ["key"], F.col("size"), "through")
            .join(targets.filter("rest > 0"), "source")
            .filter("through - size + least / 2 <= rest")
            .groupBy("source")
            .agg(
                F.max("key").alias("cutoff"),
                F.max_by(remaining_budget, "key").alias("room"),
            )
        )
        return materialize(targets.join(cutoffs, "source", "left").drop("rest"))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())) - 1
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]), source_index % len(cycle)
    )
    return docs.select(source_col).distinct().withColumn("weight", weight)


def lexical_diversity(text: Column | str) -> Column:
    """Compute Herdan's C, log(distinct words) / log(words), which is near 1 for prose of any length."""
    n_distinct = F.size(F.array_distinct(words(text)))
    return F.log(n_distinct + 2) / F.log(word_count(text) + 2)


def _with_copies(keyed_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    """Join each row to its quota and add ``copies``: the source's epochs, plus one if sampled."""

    def add_copy_count(df: DataFrame, sample_condition: str) -> DataFrame:
        return df.withColumn("copies", F.expr(f"epochs + if({sample_condition}, 1, 0)"))

    joined = keyed_docs.join(quotas, "source")
    copies_by_cutoff = add_copy_count(joined, "key <= cutoff")
    if quotas.filter("room IS NOT NULL").isEmpty():
        return copies_by_cutoff
    # A budget runs out among duplicate rows tied at the cutoff. Order them by ascending size, then
    # by a generated id, which is materialized so that it is stable across task retries.
    is_tied = F.expr("room IS NOT NULL AND key = cutoff")
    tied_rows = materialize(
        joined.filter(is_tied).withColumn("number", F.monotonically_increasing_id())
    )
    cumulative_sizes = running_sum(
        tied_rows, ["source"], ["size", "number"], F.col("size"), "through"
    )
    tied_copies = add_copy_count(cumulative_sizes, "through - size / 2 <= room").drop(
        "number", "through"
    )
    return copies_by_cutoff.filter(~is_tied).unionByName(tied_copies)


def _fill_missing_with_zero(number: Column) -> Column:
    return F.coalesce(F.nanvl(number.cast("double"), F.lit(0.0)), F.lit(0.0))
