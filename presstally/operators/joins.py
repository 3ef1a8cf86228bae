"""Joins that keep partitions balanced when join keys are skewed.

Most reports avoid skew by aggregating to the join key first. Use these joins when every row must
be preserved.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstally.functions.columns import quoted, unique_column_name
from presstally.session import get_shuffle_partitions

# Use more salts than partitions so that hashing fills the partitions evenly. A key is hot if it
# exceeds one salt's share of the work, which bounds the number of hot keys.
SALTS_PER_PARTITION = 4

# Maps each hot key's hash to its number of salts.
HotKeys = Mapping[int, int]

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot_keys: HotKeys | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a large table to a `lookup` with few rows per key, with the same result as `join`.

    Spark broadcasts the lookup if it is small enough. Otherwise, rows whose key is null or in
    `hot_keys` are salted by their input partition ID and `spread_by` columns, and lookup rows for
    hot keys are replicated for every salt. Unlike a random salt, this one is stable across task
    retries.

    Adaptive query execution handles any remaining skew, but only if both sides read directly from
    a shuffle. A lookup that was just grouped by the join key would not; adding the salt to the
    join key forces that shuffle.
    """
    _validate_join_type(how, _LOOKUP_JOIN_TYPES)
    salt_col = unique_column_name(rows, "salt")
    salt_count = _salt_count(_key_hash(rows, on), hot_keys or {})
    row_salt_count = F.when(_has_null_key(on), _total_salts(rows)).otherwise(salt_count)
    return (
        rows.withColumn(
            salt_col, F.pmod(F.hash(F.spark_partition_id(), *spread_by), row_salt_count)
        )
        .join(
            lookup.withColumn(salt_col, _explode_salts(salt_count)),
            [*on, salt_col],
            how,
        )
        .drop(salt_col)
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Scan the join keys of `rows` to detect hot keys, then run `lookup_join`.

    The salt is computed from every hashable column, so select only the columns you need. Hot key
    detection is skipped if either side is small enough to broadcast.
    """
    _validate_join_type(how, _LOOKUP_JOIN_TYPES)
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    hot_keys = {} if _is_broadcastable(rows) else find_hot_keys(rows, on)
    return lookup_join(rows, lookup, on, how, hot_keys, _hashable_columns(rows))


def fan_out_join(
    rows: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    line_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner or left join that handles skew on either or both sides.

    A key's size is the product of its left and right row counts. Hot keys are salted on both
    sides, and each pair of left and right buckets is joined independently (fragment and replicate).
    Pass `line_counts`, with the per-key counts of `rows` in a `lines` column, to save a scan.
    """
    _validate_join_type(how, ("inner", "left"))
    if _is_broadcastable(right_df):
        return rows.join(F.broadcast(right_df), list(on), how)
    key_hash = _key_hash(rows, on)
    has_null = _has_null_key(on)
    if line_counts is None:
        line_counts = rows.withColumn("lines", F.lit(1))
    key_counts = (
        line_counts.filter(~has_null)
        .select(key_hash, "lines", F.lit(0))
        .union(right_df.filter(~has_null).select(key_hash, F.lit(0), F.lit(1)))
        .toDF("key", "ours", "theirs")
        .groupBy("key")
        .agg(F.sum("ours").alias("ours"), F.sum("theirs").alias("theirs"))
        .withColumn("size", F.expr("double(greatest(ours, 1)) * greatest(theirs, 1)"))
    )
    left_splits, right_splits = {}, {}
    for hot_key in _collect_skewed_keys(key_counts):
        ideal_right_splits = math.sqrt(
            hot_key.shares * hot_key.theirs / max(hot_key.ours, 1)
        )
        right_splits[hot_key.key] = max(
            1, round(min(ideal_right_splits, hot_key.shares, hot_key.theirs))
        )
        left_splits[hot_key.key] = math.ceil(hot_key.shares / right_splits[hot_key.key])
    left_salt_count = _salt_count(key_hash, left_splits)
    right_salt_count = _salt_count(key_hash, right_splits)

    def compute_salt(df: DataFrame, salt_count: Column) -> Column:
        return F.pmod(
            F.hash(F.spark_partition_id(), *_hashable_columns(df)), salt_count
        )

    left_salt_col, right_salt_col, matched_col = (
        unique_column_name(rows, name) for name in ("down", "across", "found")
    )
    salted_left = rows.withColumn(
        left_salt_col,
        compute_salt(
            rows, F.when(has_null, _total_salts(rows)).otherwise(left_salt_count)
        ),
    )
    salted_right = right_df.withColumns(
        {
            right_salt_col: compute_salt(right_df, right_salt_count),
            matched_col: F.lit(True),
        }
    )
    return (
        salted_left.withColumn(right_salt_col, _explode_salts(right_salt_count))
        .join(
            salted_right.withColumn(left_salt_col, _explode_salts(left_salt_count)),
            [*on, left_salt_col, right_salt_col],
            how,
        )
        # A key salted on the right always has a match, so drop unmatched rows from empty buckets.
        .filter(F.isnotnull(matched_col) | (right_salt_count == 1))
        .drop(left_salt_col, right_salt_col, matched_col)
    )


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], weight: str | None = None
) -> HotKeys:
    """Find the keys that exceed one salt's share of the row count, or of the total `weight`."""
    key_sizes = rows.groupBy(F.xxhash64(*on).alias("key")).agg(
        F.sum(weight or F.lit(1)).alias("size")
    )
    return {
        hot_key.key: math.ceil(hot_key.shares)
        for hot_key in _collect_skewed_keys(key_sizes)
    }


def first_per_key(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    order_by: str = "row_ord",
    per: Sequence[str] = (),
) -> DataFrame:
    """Return `columns` from the first row of each non-null `key`; `order_by` must be unique.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    first_values = [F.min_by(column, order_by).alias(column) for column in columns]
    return rows.filter(F.isnotnull(key)).groupBy(*per, key).agg(*first_values)


def _collect_skewed_keys(key_sizes: DataFrame) -> list:
    """Collect rows whose `size` exceeds one salt's share of the total; `shares` is the ratio."""
    size_per_salt = key_sizes.agg(
        F.greatest(F.sum("size") / _total_salts(key_sizes), F.lit(1))
    ).scalar()
    return (
        key_sizes.withColumn("shares", F.col("size") / size_per_salt)
        .filter("shares > 1")
        .collect()
    )


def _salt_count(key_hash: Column, hot_keys: HotKeys) -> Column:
    """Return each key's salt count, rounded up to a power of two to keep the expression short."""
    keys_by_salt_count = defaultdict(list)
    for key, count in sorted(hot_keys.items()):
        keys_by_salt_count[1 << (count - 1).bit_length()].append(key)
    cases = [
        F.when(key_hash.isin(keys), count)
        for count, keys in keys_by_salt_count.items()
        if count > 1
    ]
    return F.coalesce(*cases, F.lit(1))


def _explode_salts(salt_count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), salt_count - 1))


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    # Hashes depend on the data type, so cast both sides to the key types of `rows`.
    schema = rows.schema.toNullable()
    return F.xxhash64(*[F.col(key).cast(schema[key].dataType) for key in on])


def _has_null_key(on: Sequence[str]) -> Column:
    return reduce(or_, map(F.isnull, on))


def _total_salts(rows: DataFrame) -> int:
    return SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)


def _hashable_columns(rows: DataFrame) -> list[str]:
    return [quoted(name) for name, data_type in rows.dtypes if "map<" not in data_type]


def _is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark's estimate of `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _validate_join_type(how: str, allowed: Sequence[str]) -> None:
    if how not in allowed:
        raise ValueError(f"how must be one of {allowed}, not {how!r}")
