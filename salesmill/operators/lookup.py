"""Many-to-one lookup joins for large tables, at any key cardinality or skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmill.session import checkpoint

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SLICE = 50_000
MAX_SALTED_KEYS = 100_000

_SAMPLED_ROWS_PER_SALT = 100


class Lookup:
    """A checkpointed lookup table with one row per key, whose estimated size determines the join strategy.

    It is broadcast if it is small enough and the session allows broadcasts. Otherwise both sides are shuffled, and
    skewed keys are salted to spread their rows across tasks.
    """

    def __init__(self, lookup_df: DataFrame, key: Sequence[str]) -> None:
        self.table = checkpoint(lookup_df)
        self.key = list(key)
        broadcast_enabled = not lookup_df.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        self.is_small = (
            broadcast_enabled and _estimate_size_bytes(self.table) <= BROADCAST_BYTES
        )

    def join(self, rows: DataFrame, how: str, *, reused: bool = False) -> DataFrame:
        """Join ``rows`` to the lookup table. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        The salt is a hash of the whole row, so duplicate rows should carry a unique id to be spread evenly.
        With ``reused``, the result is checkpointed if the join requires a shuffle.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.key, how)
        joined_df = _salted_join(rows, self.table, self.key, how)
        return checkpoint(joined_df) if reused else joined_df

    def narrowed_to(self, *tables: DataFrame) -> Lookup:
        """Return a lookup pruned to the keys present in ``tables``. A broadcastable lookup is returned unchanged."""
        if self.is_small:
            return self
        keys_df = reduce(
            DataFrame.union, (table.select(*self.key) for table in tables)
        ).distinct()
        return Lookup(self.table.join(keys_df, self.key, "left_semi"), self.key)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into matched (checkpointed) and unmatched rows, shuffling it at most once."""
        if self.is_small:
            return checkpoint(self.join(rows, "left_semi")), self.join(
                rows, "left_anti"
            )
        flagged_df = checkpoint(
            _salted_join(
                rows,
                self.table.selectExpr(*self.key, "true AS _found"),
                self.key,
                "left",
            )
        )
        return checkpoint(
            flagged_df.filter("_found").drop("_found")
        ), flagged_df.filter("_found IS NULL").drop("_found")


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Join on key and salt, assigning each row one salt and replicating each lookup row for every salt of its key."""
    skewed_keys_df = F.broadcast(_find_skewed_keys(rows, key))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            skewed_keys_df, F.xxhash64(*key) == F.col("_frequent_key"), "left"
        )
        return joined_df.withColumn("_slice", salt).drop(*skewed_keys_df.columns)

    num_salts = F.coalesce("_slices", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*rows.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        add_salt(rows, row_salt)
        .join(add_salt(lookup_df, all_salts).hint("merge"), [*key, "_slice"], how)
        .drop("_slice")
    )


def _find_skewed_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return the hashes and salt counts of skewed keys, capped to fit in a broadcast. Other keys are not salted."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SLICE)
    salt_counts_df = (
        rows.sample(fraction, seed=0)
        .groupBy(F.xxhash64(*key).alias("_frequent_key"))
        .agg(F.ceil(F.count("*") / fraction / ROWS_PER_SLICE).alias("_slices"))
    )
    return checkpoint(
        salt_counts_df.filter("_slices > 1")
        .orderBy(F.desc("_slices"))
        .limit(MAX_SALTED_KEYS)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame with numeric, string and numeric array columns."""
    size_exprs = [str(16 * len(df.columns))]
    for name, data_type in df.dtypes:
        if data_type == "string":
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif data_type.startswith("array"):
            size_exprs.append(f"8 * coalesce(array_size({name}), 0)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
