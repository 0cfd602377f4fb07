"""Point-in-time URL filtering with blocklists and allowlists.

Domains change owners and get cleaned up, so a page should be checked against the lists as of its
fetch time rather than the current ones. Dated list entries are converted to validity intervals,
and an as-of join finds the entries that were active at each capture's fetch time.

A list entry has these columns:

- ``list_name``: the list that it belongs to.
- ``pattern``: a domain, which also matches its subdomains, or a host with a path, which also
  matches its subpaths. Scheme, port, a leading ``www.``, query string and host case are ignored.
- ``action``: ``block``, ``allow``, or ``remove`` to take the pattern off the list.
- ``listed_on``: the effective date. It supersedes the list's previous entry at 00:00 UTC that day.
- ``expires_on``: an optional expiry date. The entry stops applying at 00:00 UTC that day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tillhouse.llm.texts import WHITE_SPACE, unique_column_name
from tillhouse.operators.skew import salted_join, skew_join
from tillhouse.runtime import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
DAYS_PER_CELL = 64

_ACTIONS_BY_ASCENDING_PRIORITY = [REMOVE, ALLOW, BLOCK]
_NO_EXPIRY_DAY = 2**31 - 1
_MICROSECONDS_PER_DAY = 86_400_000_000
# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/?#]*+\]|[^/?#:\s]*+)(?::[0-9]*+)?+(?=[/?#]|\z)([^?#]*+)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to intervals: list_name, pattern, action, valid_from and valid_to.

    ``valid_to`` is exclusive, and null if open-ended. Entries without a parseable pattern, a date
    or a known action are dropped; null is a valid list name. Entries are deduplicated per list,
    pattern and day, preferring block over allow over remove, and then the latest expiry. That
    leaves one row per day, so the number of days bounds the size of each window partition.
    """
    no_expiry = F.lit(None).cast("date")
    expires_on = (
        _utc_date(entries, "expires_on")
        if "expires_on" in entries.columns
        else no_expiry
    )
    priority = F.array_position(F.lit(_ACTIONS_BY_ASCENDING_PRIORITY), F.col("action"))
    sort_key = F.struct(
        priority, expires_on.isNull(), expires_on.alias("expires_on"), "action"
    )
    daily_entries = (
        entries.filter(priority > 0)
        .select(
            "list_name",
            normalise_url("pattern").alias("pattern"),
            _utc_date(entries, "listed_on").alias("valid_from"),
            sort_key.alias("terms"),
        )
        .dropna(subset=["pattern", "valid_from"])
        .groupBy("list_name", "pattern", "valid_from")
        .agg(F.max("terms").alias("terms"))
    )
    window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    valid_to = F.least(F.lead("valid_from").over(window), "terms.expires_on").alias(
        "valid_to"
    )
    intervals = daily_entries.select(
        "list_name", "pattern", "terms.action", "valid_from", valid_to
    )
    return intervals.filter(F.col("action") != REMOVE).filter(
        "(valid_to <= valid_from) IS NOT TRUE"
    )


def with_blocklist_status(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` and the matched ``entry`` (see ``build_validity_intervals``) to each capture.

    Among the entries that match the URL and were active at fetch time, the longest pattern takes
    precedence, then block over allow, then the first list by name. A capture with no match, or a
    null or unparseable URL, is not blocked and has a null entry. One with a null fetch time matches
    only open-ended entries. URLs may have any length, duplicate rows are preserved, existing
    ``blocked`` and ``entry`` columns are overwritten, and empty input gives an empty result.
    """
    visit_col = unique_column_name(captures, "visit")
    match_col = unique_column_name(captures, "decided")
    day = F.coalesce(
        F.unix_date(_utc_date(captures, time_col)), F.lit(_NO_EXPIRY_DAY - 1)
    )
    keyed = captures.withColumn(
        visit_col, F.struct(normalise_url(url_col).alias("at"), day.alias("day"))
    )
    visits = materialize(keyed.select(F.col(visit_col).alias("visit")).distinct())
    matches = _join_active_entries(
        visits, materialize(build_validity_intervals(entries))
    )

    precedence = F.struct(
        -F.length("entry.pattern"), F.col("entry.action") != BLOCK, "entry"
    )
    best_matches = (
        matches.groupBy("visit")
        .agg(F.min(precedence)["entry"])
        .toDF(visit_col, match_col)
    )
    status_cols = {
        "blocked": F.col(match_col)["action"].eqNullSafe(BLOCK),
        "entry": F.col(match_col),
    }
    joined = skew_join(keyed, materialize(best_matches), visit_col, "left")
    return joined.withColumns(status_cols).drop(visit_col, match_col)


def normalise_url(url: Column | str) -> Column:
    """Normalise a URL or pattern to ``host/segment/segment``, or null if it has no host."""
    trimmed = F.btrim(url, F.lit(WHITE_SPACE))
    host = F.regexp_replace(
        F.lower(F.regexp_extract(trimmed, _URL_PATTERN, 1)), r"^www\.|\.\z", ""
    )
    path = F.regexp_replace(
        F.regexp_extract(trimmed, _URL_PATTERN, 2), r"/(?=/|\z)", ""
    )
    return F.concat(F.nullif(host, F.lit("")), path)


def _join_active_entries(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each visit to the entries that match its URL and are active on its fetch date.

    Uses an equi-join on pattern and date bucket (``cell``), so a visit is compared only with the
    few intervals near its date. Intervals are exploded only into buckets that contain visits. The
    bucket list is collected to the driver, and grows by about six items a year.
    """
    bucket = F.floor(F.col("visit.day") / DAYS_PER_CELL)
    visit_buckets = visits.agg(F.sort_array(F.collect_set(bucket))).first()[0]
    start_day = F.unix_date("valid_from")
    end_day = F.coalesce(F.unix_date("valid_to"), F.lit(_NO_EXPIRY_DAY))
    overlapping_buckets = F.filter(
        F.lit(visit_buckets).cast("array<bigint>"),
        lambda n: (start_day < (n + 1) * DAYS_PER_CELL) & (n * DAYS_PER_CELL < end_day),
    )
    join_key = F.struct("pattern", "cell").alias("slot")
    entry = F.struct(*intervals.columns).alias("entry")
    bucketed_intervals = intervals.withColumn(
        "cell", F.explode(overlapping_buckets)
    ).select(join_key, start_day.alias("first"), end_day.alias("beyond"), entry)
    patterns = _covering_patterns(F.col("visit.at"), intervals)
    probes = visits.select(
        "visit", F.explode(patterns).alias("pattern"), bucket.alias("cell")
    )
    joined = salted_join(probes.select("visit", join_key), bucketed_intervals, "slot")
    return joined.filter("first <= visit.day AND visit.day < beyond").select(
        "visit", "entry"
    )


def _covering_patterns(url: Column, intervals: DataFrame) -> Column:
    """Return a URL's domain suffixes and path prefixes, up to the maximum listed pattern depth."""

    def count_parts(text: Column, separator: str) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(separator))) + 1

    def extract_host(text: Column) -> Column:
        return F.substring_index(text, "/", 1)

    def build_affixes(
        text: Column, separator: str, max_depth: int | None, direction: int
    ) -> Column:
        depths = F.sequence(
            F.lit(1), F.least(count_parts(text, separator), F.lit(max_depth or 1))
        )
        return F.transform(
            depths,
            lambda n: F.call_function(
                "substring_index", text, F.lit(separator), n * direction
            ),
        )

    pattern = F.col("pattern")
    max_depths = intervals.agg(
        F.max(count_parts(extract_host(pattern), ".")), F.max(count_parts(pattern, "/"))
    )
    host_depth, path_depth = max_depths.first()
    return F.array_union(
        build_affixes(extract_host(url), ".", host_depth, -1),
        build_affixes(url, "/", path_depth, 1),
    )


def _utc_date(df: DataFrame, time_col: str) -> Column:
    """Return the UTC date regardless of session time zone. Naive timestamps are treated as UTC."""
    if isinstance(df.select(time_col).schema[0].dataType, TimestampType):
        epoch_days = F.floor(F.unix_micros(time_col) / _MICROSECONDS_PER_DAY)
        return F.date_from_unix_date(epoch_days.cast("int"))
    return F.col(time_col).try_cast("date")
