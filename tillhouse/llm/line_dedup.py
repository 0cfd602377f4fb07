"""Line-level deduplication across documents, using only built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import WHITE_SPACE, null_to_empty, row_key, unique_column_name
from tillhouse.operators.skew import skew_join
from tillhouse.runtime import materialize

MIN_KEY_LENGTH = 40
MIN_DOCUMENTS = 5

_HASH_BYTES = 16


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_KEY_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    count_cols: tuple[str, str] = ("n_lines", "n_dropped"),
) -> DataFrame:
    """Return every row with common lines removed, adding its original and dropped line counts.

    A line's deduplication key is the line with surrounding whitespace trimmed and A-Z lowercased.
    If a key has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents, its lines are dropped from all but the document with the largest id. Other lines are
    unchanged.

    Null or empty text counts as one empty line and is returned unchanged. Rows that share an id
    count as one document, but each is filtered on its own lines; a null id sorts lowest. Texts may
    have any number of lines, existing output columns are overwritten, and empty input produces
    empty output.

    Counting shuffles 128-bit hashes, first by hash and document, so a very frequent line does not
    cause skew. Texts are shuffled at most once, for the join with the line positions to drop.
    """
    key_col, dropped_col, lines_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "lost", "lines")
    )
    lines = F.split(null_to_empty(text_col), "\n")
    keyed = docs.withColumn(key_col, row_key(id_col, text_col))
    exploded = keyed.select(
        F.col(key_col).alias("row"), F.posexplode(lines).alias("position", "line")
    )
    positions_to_drop = _find_positions_to_drop(
        exploded, min_length, min_documents
    ).toDF(key_col, dropped_col)

    positions_to_keep = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    deduplicated_text = F.array_join(
        F.transform(positions_to_keep, lambda i: F.get(lines_col, i)), "\n"
    )
    is_unchanged = F.isnull(dropped_col) | F.isnull(text_col)
    output_columns = {
        text_col: F.when(is_unchanged, F.col(text_col)).otherwise(deduplicated_text),
        count_cols[0]: F.size(lines_col).cast("bigint"),
        count_cols[1]: F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("bigint"),
    }
    joined = keyed.join(positions_to_drop, key_col, "left").withColumn(lines_col, lines)
    return joined.withColumns(output_columns).drop(key_col, dropped_col, lines_col)


def _find_positions_to_drop(
    lines: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return the line positions to drop for each affected row."""
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    hashed = materialize(
        stripped.filter(F.length("line") >= min_length).select(
            "row", "position", _hash_case_insensitive(F.col("line")).alias("hash")
        )
    )
    common_hashes = (
        hashed.select("hash", "row.id")
        .distinct()
        .groupBy("hash")
        .agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    # Materialize both results so Spark knows their sizes before it shuffles the other join side.
    dropped = skew_join(hashed, materialize(common_hashes), "hash").filter(
        "NOT (row.id <=> keeper)"
    )
    return materialize(
        dropped.groupBy("row").agg(F.collect_set("position").alias("positions"))
    )


def _hash_case_insensitive(line: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    is_ascii = F.length(line) == F.octet_length(line)
    lowercased = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    return F.unhex(F.substring(F.sha2(lowercased, 256), 1, 2 * _HASH_BYTES))
