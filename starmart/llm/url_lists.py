"""Classify captures against the blocklist and allowlist entries in effect at fetch time.

Dated list entries are converted to validity intervals. Each capture is exploded into a few candidate
lookup keys, and each key is joined to the intervals that contain the fetch time.

The join key includes a time bucket, so a long history doesn't multiply the comparisons. An interval
shorter than a bucket is assigned to the one or two buckets it overlaps. Longer intervals, at most one
per entry and bucket, share a long-lived bucket. Each capture probes its own bucket and the shared one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.bitmap import filter_possible_matches
from starmart.llm.rows import pack_row, unpack_row
from starmart.llm.urls import url_host, url_query, url_segments
from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize

# Ordered from least to most specific: domain (including subdomains), exact host, path prefix, exact URL.
SCOPES = ("domain", "host", "prefix", "url")
ACTIONS = ("allow", "block")
TIME_BUCKET_SIZE = timedelta(days=30)

_ENTRY_COLUMNS = ("list_name", "action", "scope", "pattern")
_LONG_LIVED_BUCKET = -(1 << 62)


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Return each entry's ``[valid_from, valid_to)`` intervals, with a null ``valid_to`` if still active.

    ``entries_df`` has ``list_name``, ``action``, ``scope``, ``pattern``, ``dated_at``, and ``listed``,
    which is true for an addition and false for a removal. An addition is valid until the entry's next
    row and takes precedence over a removal with the same timestamp. Patterns are canonicalized.
    Duplicates and rows with a null, an unknown action or scope, or no host are dropped.
    """
    normalized_df = entries_df.select(
        *_ENTRY_COLUMNS[:-1],
        _canonicalize_pattern(F.col("scope"), F.col("pattern")).alias("pattern"),
        F.col("dated_at").try_cast("timestamp").alias("valid_from"),
        "listed",
    )
    valid_df = normalized_df.dropna().filter(F.col("action").isin(*ACTIONS))
    changes_df = valid_df.groupBy(*_ENTRY_COLUMNS, "valid_from").agg(
        F.bool_or("listed").alias("listed")
    )
    changes_df = changes_df.withColumn("period", _time_bucket(F.col("valid_from")))

    # Find the next change within each bucket, then across buckets, so no window partition holds a full history.
    first_changes_df = changes_df.groupBy(*_ENTRY_COLUMNS, "period").agg(
        F.min("valid_from").alias("first")
    )
    next_bucket_df = first_changes_df.withColumn(
        "later",
        F.lead("first").over(Window.partitionBy(*_ENTRY_COLUMNS).orderBy("period")),
    )
    next_in_bucket = F.lead("valid_from").over(
        Window.partitionBy(*_ENTRY_COLUMNS, "period").orderBy("valid_from")
    )
    intervals_df = changes_df.join(
        next_bucket_df, [*_ENTRY_COLUMNS, "period"]
    ).withColumn("valid_to", F.coalesce(next_in_bucket, "later"))
    return intervals_df.filter("listed").select(
        *_ENTRY_COLUMNS, "valid_from", "valid_to"
    )


def classify_captures(captures_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Classify each capture (``url``, ``fetched_at``) using the list entries active at its fetch time.

    ``lists`` contains the names of all matching lists. The most specific entry wins; ties go to block
    over allow, then to the list name that sorts last. ``blocked`` is the result, and ``list_name``,
    ``scope``, ``pattern``, ``valid_from`` and ``valid_to`` describe the winning entry or are null.

    A capture without a host or fetch time matches nothing and isn't blocked. URLs of any length are
    supported, duplicate captures are preserved, and input columns named like a result column are
    overwritten. With no entries nothing is blocked, and empty input returns no rows. All input
    columns are materialized once, so exclude page bodies.
    """
    intervals_df = materialize(build_validity_intervals(entries_df))
    max_depth = (
        intervals_df.agg(F.max(F.size(F.split("pattern", "[./]")))).first()[0] or 1
    )
    url, fetched_at = F.col("url"), F.col("at")
    parsed_df = materialize(
        captures_df.select(
            pack_row(captures_df.columns),
            F.monotonically_increasing_id().alias("serial"),
            F.col("fetched_at").try_cast("timestamp").alias("at"),
            url_host(url).alias("host"),
            url_segments(url).alias("segments"),
            url_query(url).alias("query"),
        )
    )
    keyed_intervals_df = intervals_df.withColumn(
        "key", F.concat_ws(" ", "scope", "pattern")
    )
    capture_keys_df = parsed_df.dropna(subset=["host", "at"]).select(
        "serial", "at", F.explode(_keys(max_depth)).alias("key")
    )
    probe_buckets = F.array(_time_bucket(fetched_at), F.lit(_LONG_LIVED_BUCKET))
    probes_df = materialize(
        filter_possible_matches(capture_keys_df, keyed_intervals_df, "key")
    ).withColumn("period", F.explode(probe_buckets))

    is_active = (F.col("valid_from") <= fetched_at) & (
        F.isnull("valid_to") | (fetched_at < F.col("valid_to"))
    )
    bucketed_df = keyed_intervals_df.withColumn(
        "period", F.explode(_validity_buckets())
    )
    matches_df = lookup_join(
        probes_df,
        bucketed_df,
        ["key", "period"],
        "inner",
        where=is_active,
        spread_by=["serial"],
    )
    priority = F.struct(
        F.array_position(F.lit(list(SCOPES)), F.col("scope")),
        F.length("pattern"),
        "action",
        "list_name",
    )
    best_match = F.max_by(
        F.struct(*_ENTRY_COLUMNS, "valid_from", "valid_to"), priority
    ).alias("entry")
    classified_df = matches_df.groupBy("serial").agg(
        best_match, F.sort_array(F.collect_set("list_name")).alias("lists")
    )

    result_columns = {
        "blocked": F.col("entry.action").eqNullSafe("block"),
        **{
            name: F.col("entry")[name]
            for name in ("list_name", "scope", "pattern", "valid_from", "valid_to")
        },
        "lists": F.coalesce("lists", F.array().cast("array<string>")),
    }
    return unpack_row(parsed_df.join(classified_df, "serial", "left"), result_columns)


def _canonicalize_pattern(scope: Column, pattern: Column) -> Column:
    host = url_host(pattern)
    path = F.when(host.isNotNull(), F.concat_ws("/", host, url_segments(pattern)))
    return (
        F.when(scope.isin("domain", "host"), host)
        .when(scope == "prefix", path)
        .when(scope == "url", F.concat(path, url_query(pattern)))
    )


def _keys(max_depth: int) -> Column:
    """Build a capture's scope and pattern join keys. No entry has more than ``max_depth`` labels or segments."""
    labels = F.split("host", r"\.")
    segments = F.col("segments")

    def domain_key(depth: Column) -> Column:
        return F.concat(
            F.lit("domain "), F.concat_ws(".", F.slice(labels, -depth, depth))
        )

    def prefix_key(depth: Column) -> Column:
        return F.concat(
            F.lit("prefix "), F.concat_ws("/", "host", F.slice(segments, 1, depth))
        )

    return F.concat(
        F.transform(
            F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_depth))), domain_key
        ),
        F.transform(
            F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_depth))),
            prefix_key,
        ),
        F.array(
            F.concat(F.lit("host "), "host"),
            F.concat(F.lit("url "), F.concat_ws("/", "host", segments), "query"),
        ),
    )


def _validity_buckets() -> Column:
    start = F.col("valid_from")
    end = F.col("valid_to")
    is_short = (
        F.unix_seconds(end) - F.unix_seconds(start) < TIME_BUCKET_SIZE.total_seconds()
    )
    return F.when(
        is_short, F.sequence(_time_bucket(start), _time_bucket(end))
    ).otherwise(F.array(F.lit(_LONG_LIVED_BUCKET)))


def _time_bucket(timestamp: Column) -> Column:
    return F.floor(F.unix_seconds(timestamp) / TIME_BUCKET_SIZE.total_seconds())
