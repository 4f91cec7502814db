"""Detect and resolve duplicate sales records.

Rows with the same business key agree on a column when its minimum equals its maximum. This aggregation state has a
fixed size and supports partial aggregation before the shuffle, so a key may have any number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmill.functions.literals import typed_literal
from salesmill.operators.lookup import Lookup
from salesmill.operators.parsing import (
    parse_amounts,
    parse_key,
    to_stored_types,
    with_calendar,
    filter_complete_keys,
)
from salesmill.schema import (
    BUSINESS_COLUMNS,
    BUSINESS_KEY,
    DETAIL_COLUMNS,
    MARGIN_COLUMNS,
    MONEY_COLUMNS,
    SALE_COLUMNS,
)
from salesmill.session import checkpoint

# The hash comes first, so that sorting by key almost always needs only one numeric comparison.
HASHED_KEY = ("key_hash", *BUSINESS_KEY)

# Target bucket size within a month. A key with at least this many rows is treated as a hot key.
ROWS_PER_BUCKET = 100_000

_SAMPLED_ROWS_PER_BUCKET = 100
_MERGED_COLUMNS = (*DETAIL_COLUMNS, *MARGIN_COLUMNS)


def drop_exact_duplicates(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate on all business columns, keeping the lowest ``row_id`` and the row count as ``copies``."""
    deduplicated_df = bronze_df.groupBy(*BUSINESS_COLUMNS).agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("copies")
    )
    return deduplicated_df.select("row_id", "copies", *BUSINESS_COLUMNS)


def aggregate_by_key(
    parsed_df: DataFrame, *extra_aggs: Column, compare: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Return one row per business key with its merged columns, ``row_count``, ``outcome`` and any ``extra_aggs``.

    The outcomes, in order of precedence, are ``incomplete`` (a null in the key), ``single``, ``contradictory`` (a
    ``compare`` column has conflicting values), ``consolidated`` (the rows differ only by nulls) and ``exact``.
    ``is_settled`` flags the keys that produce a Gold row: those that are neither incomplete nor contradictory.
    """
    return parsed_df.groupBy(*HASHED_KEY).agg(
        *(F.expr(f"max({name}) AS {name}") for name in _MERGED_COLUMNS),
        F.count("*").alias("row_count"),
        F.expr(_outcome_sql(compare)).alias("outcome"),
        F.expr(f"every(has_key) AND NOT {_any_conflict_sql(compare)}").alias(
            "is_settled"
        ),
        *extra_aggs,
    )


def merge_consistent_sales(parsed_df: DataFrame) -> DataFrame:
    """Return one merged row per complete key without conflicts. This is all Gold needs, and takes a single shuffle."""
    return (
        aggregate_by_key(parsed_df)
        .filter("is_settled")
        .select("key_hash", *SALE_COLUMNS)
    )


def resolve_duplicates(
    parsed_df: DataFrame, compare: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Merge consistent duplicates into one row per key, and keep and flag all rows of keys with conflicts.

    Rows with an incomplete key are dropped.
    """
    return select_silver_rows(classify_duplicates(parsed_df, compare))


def classify_duplicates(
    parsed_df: DataFrame, compare: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Add each key's ``outcome`` and ``merged_<column>`` values to its rows, and flag its first row with ``is_first``.

    Rows are shuffled once, by month and bucket, and can then be written partitioned by month. Hot keys are salted
    across all buckets and classified by a separate aggregation, which has at most one row per full bucket.
    """
    dated_df = with_calendar(parsed_df, "period_key")
    num_buckets, hot_hashes = _plan_buckets(dated_df)
    is_hot = F.col("key_hash").isin(hot_hashes)
    row_hash = F.when(is_hot | ~F.col("has_key"), F.xxhash64(*parsed_df.columns))
    bucketed_df = dated_df.withColumn(
        "share", F.coalesce(row_hash, "key_hash")
    ).withColumn("bucket", F.pmod("share", num_buckets))

    def classification_sql(over_clause: str = "") -> dict[str, str]:
        merged_exprs = {
            f"merged_{name}": f"max({name}){over_clause}" for name in _MERGED_COLUMNS
        }
        return {"outcome": _outcome_sql(compare, over_clause), **merged_exprs}

    window_prefix = f""" OVER (PARTITION BY period_key, bucket, share, {", ".join(BUSINESS_KEY)} ORDER BY has_key
                        ROWS BETWEEN UNBOUNDED PRECEDING AND"""
    classified_df = bucketed_df.repartition("period_key", "bucket").selectExpr(
        "*",
        *(
            f"{sql} AS {name}"
            for name, sql in classification_sql(
                f"{window_prefix} UNBOUNDED FOLLOWING)"
            ).items()
        ),
        f"row_number(){window_prefix} CURRENT ROW) = 1 AS is_first",
    )
    if not hot_hashes:
        return classified_df
    key_summary = F.struct(
        *(F.expr(sql).alias(name) for name, sql in classification_sql().items()),
        F.min("share").alias("share"),
    )
    hot_keys_df = checkpoint(
        bucketed_df.filter(is_hot).groupBy(*HASHED_KEY).agg(key_summary.alias("hot"))
    )
    hot_summary = F.col("hot")
    overrides = {
        name: F.when(hot_summary.isNull(), F.col(name)).otherwise(hot_summary[name])
        for name in classification_sql()
    }
    overrides["is_first"] = F.expr("is_first AND share = nvl(hot.share, share)")
    return (
        classified_df.join(F.broadcast(hot_keys_df), list(HASHED_KEY), "left")
        .withColumns(overrides)
        .drop("hot")
    )


def select_silver_rows(classified_df: DataFrame) -> DataFrame:
    """Filter ``classify_duplicates`` output to all rows of conflicting keys and one merged row per other complete key."""
    value_exprs = (
        (
            name
            if name in BUSINESS_KEY
            else f"if(has_contradiction, {name}, merged_{name}) AS {name}"
        )
        for name in SALE_COLUMNS
    )
    silver_df = (
        classified_df.selectExpr("*", "outcome = 'contradictory' AS has_contradiction")
        .filter("has_contradiction OR is_first AND outcome != 'incomplete'")
        .selectExpr(*value_exprs, "has_contradiction", "key_hash", "period_key")
    )
    return to_stored_types(silver_df)


def duplicate_groups(parsed_df: DataFrame) -> DataFrame:
    """Return each complete key that has multiple rows, with its lowest ``row_id`` and its outcome."""
    grouped_df = aggregate_by_key(parsed_df, F.min("row_id").alias("first_row_id"))
    duplicates_df = grouped_df.filter("outcome NOT IN ('incomplete', 'single')")
    return duplicates_df.select("first_row_id", *BUSINESS_KEY, "row_count", "outcome")


def conflict_details(bronze_df: DataFrame) -> DataFrame:
    """Return the distinct values of each conflicting column, for every key with conflicts.

    Money columns are compared numerically, and reported using the raw text of the first row with that value.
    """
    raw_text_columns = {name: f"{name}_text" for name in MONEY_COLUMNS}
    with_raw_text_df = bronze_df.withColumns(
        {text_column: F.col(name) for name, text_column in raw_text_columns.items()}
    )
    duplicates_df = checkpoint(
        filter_by_key_hashes(
            with_raw_text_df, _find_duplicate_hashes(filter_complete_keys(bronze_df))
        )
    )
    conflict_flags = F.expr(
        f"array({', '.join(map(_conflict_sql, DETAIL_COLUMNS))})"
    ).alias("conflicts")
    conflicting_keys_df = aggregate_by_key(
        duplicates_df, F.min("row_id").alias("key_row_id"), conflict_flags
    ).filter("NOT is_settled")
    stack_args = ", ".join(
        f"'{name}', conflicts[{position}], string({name}), {raw_text_columns.get(name, name)}"
        for position, name in enumerate(DETAIL_COLUMNS)
    )
    unpivot_sql = f"stack({len(DETAIL_COLUMNS)}, {stack_args}) AS (column_name, differs, value, text)"
    return (
        Lookup(
            conflicting_keys_df.select(*HASHED_KEY, "key_row_id", "conflicts"),
            HASHED_KEY,
        )
        .join(duplicates_df, "inner")
        .selectExpr("key_row_id", "row_id", unpivot_sql)
        .filter("differs AND value IS NOT NULL")
        .groupBy("key_row_id", "column_name", "value")
        .agg(
            F.min("row_id").alias("value_row_id"),
            F.min_by("text", "row_id").alias("value_text"),
            F.count("*").alias("value_rows"),
        )
        .drop("value")
    )


def filter_by_key_hashes(bronze_df: DataFrame, key_hashes: Lookup) -> DataFrame:
    """Return the parsed Bronze rows that match ``key_hashes``. Amounts are parsed only for matching rows."""
    return parse_amounts(key_hashes.join(parse_key(bronze_df), "inner"))


def _find_duplicate_hashes(keyed_df: DataFrame) -> Lookup:
    return Lookup(
        keyed_df.groupBy("key_hash").count().filter("count > 1").select("key_hash"),
        ["key_hash"],
    )


def _plan_buckets(dated_df: DataFrame) -> tuple[Column, list[int]]:
    """Estimate the bucket count for each row's month and the hot key hashes. Sampling affects only the plan."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_BUCKET / ROWS_PER_BUCKET)
    estimated_buckets = F.count("*") / (fraction * ROWS_PER_BUCKET)
    # Unlike ``sample``, a filter is pushed down below the parsing, so only the sampled rows are parsed.
    sample_by_key = dated_df.filter(F.rand(0) < fraction).groupBy(
        F.zeroifnull("period_key").alias("month"), "key_hash"
    )
    hot_hashes = F.collect_list(F.when(F.col("load") >= 1, F.col("key_hash")))
    month_stats = (
        sample_by_key.agg(estimated_buckets.alias("load"))
        .groupBy("month")
        .agg(F.sum("load").alias("load"), hot_hashes.alias("hot"))
        .collect()
    )
    bucket_counts = [
        {"month": row.month, "buckets": math.ceil(row.load)} for row in month_stats
    ]
    buckets_by_month = F.map_from_entries(
        typed_literal(bucket_counts, "array<struct<month int, buckets int>>")
    )
    num_buckets = F.coalesce(buckets_by_month[F.zeroifnull("period_key")], F.lit(1))
    return num_buckets, [key_hash for row in month_stats for key_hash in row.hot]


def _outcome_sql(compare: Sequence[str], over_clause: str = "") -> str:
    """Build the SQL for a key's outcome as an aggregate, or as a window expression if ``over_clause`` is given."""
    has_partial_nulls = " OR ".join(
        f"count({name}){over_clause} NOT IN (0, count(*){over_clause})"
        for name in compare
    )
    return f"""
        CASE WHEN NOT min(has_key){over_clause} THEN 'incomplete'
             WHEN count(*){over_clause} = 1 THEN 'single'
             WHEN {_any_conflict_sql(compare, over_clause)} THEN 'contradictory'
             WHEN {has_partial_nulls} THEN 'consolidated'
             ELSE 'exact' END"""


def _conflict_sql(name: str, over_clause: str = "") -> str:
    return f"min({name}){over_clause} IS DISTINCT FROM max({name}){over_clause}"


def _any_conflict_sql(columns: Sequence[str], over_clause: str = "") -> str:
    return f"({' OR '.join(_conflict_sql(name, over_clause) for name in columns)})"
