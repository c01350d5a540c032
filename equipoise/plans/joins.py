"""Equi-joins with size-based broadcasting and salting for skewed keys."""

from __future__ import annotations

import copy
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from equipoise.plans.staging import materialize_with_metrics
from equipoise.session import get_broadcast_threshold, get_shuffle_partitions, task_rows

# The hot key list is broadcast, so only the heaviest keys are salted. Any remaining key accounts for
# less than 1 / _MAX_HOT_KEYS of the work and is joined unsalted.
_MAX_HOT_KEYS = 100_000
_MAX_TILE_PARTITIONS = 200_000
# Salt buckets are hashed to tasks, so many small buckets balance the load better than a few large ones.
_PARTS_PER_TASK = 16
# Hot key detection samples about this many rows per salt bucket.
_SAMPLES_PER_PART = 30
# Output rows are streamed, not buffered, so a tile may emit this multiple of the per-task row limit.
_OUTPUT_ROWS_PER_BUFFERED_ROW = 32
_FIELD_BYTES = 8
_MAX_STREAM_PARTS = 32


class Lookup:
    """A materialized lookup table with at most a few rows per key.

    The table is broadcast if its estimated size is within the threshold. Otherwise a shuffle join is
    used, in which hot keys are salted and their lookup rows replicated. Passing `rows_per_key`, the
    row count per key on the other side of the join, avoids a scan to detect hot keys. `metrics` are
    additional aggregates to collect during materialization.
    """

    def __init__(
        self, table: DataFrame, rows_per_key: Column | None = None, **metrics: Column
    ) -> None:
        size_bytes = F.sum(_estimate_row_bytes(table))
        self.table, self.metrics = materialize_with_metrics(
            table, rows=F.count("*"), size=size_bytes, **metrics
        )
        self.row_count: int = self.metrics["rows"]
        self.is_small = self.metrics["size"] <= get_broadcast_threshold(
            table.sparkSession
        )
        self._rows_per_key = rows_per_key

    def where(self, condition: Column) -> Lookup:
        """Return a filtered lookup that reuses the full table's metrics."""
        filtered = copy.copy(self)
        filtered.table = self.table.where(condition)
        return filtered

    def select(self, *columns: Column | str) -> Lookup:
        """Return a projected lookup that reuses the full table's metrics."""
        projected = copy.copy(self)
        projected.table, projected._rows_per_key = self.table.select(*columns), None
        return projected

    def attach(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join `rows` to the lookup table, or to its selected `columns`, with an inner, left, semi or anti join."""
        lookup_df = self.table if columns is None else self.table.select(*on, *columns)
        if self.is_small:
            return rows.join(F.broadcast(lookup_df), list(on), how)
        if rows.isStreaming:
            # Hot keys can't be detected up front in a stream, so salt every key.
            num_buckets = F.lit(
                min(get_shuffle_partitions(rows.sparkSession), _MAX_STREAM_PARTS)
            )
            join_sides = [
                side.withColumn("_parts", num_buckets) for side in (rows, lookup_df)
            ]
        else:
            key = _key_hash(on, rows, lookup_df)
            skew_plan, total_buckets = _find_hot_keys(
                rows if self._rows_per_key is None else self.table,
                key,
                self._rows_per_key,
            )
            if not total_buckets:
                return rows.join(lookup_df.hint("merge"), list(on), how)
            join_sides = [
                _join_skew_plan(side, skew_plan, key) for side in (rows, lookup_df)
            ]
        salted_df = join_sides[0].select(
            *rows.columns, _part(rows, "_parts").alias("_salt")
        )
        replicated_df = join_sides[1].select(
            *lookup_df.columns, _explode_salts("_parts").alias("_salt")
        )
        return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
            "_salt"
        )


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    Non-skewed groups use a window, which costs one shuffle. The `by` columns are shuffled as a compact
    key; the originals are only shuffled if used downstream. Hot groups use partial aggregation instead,
    and the result is joined back to their rows.
    """
    key = F.xxhash64(*by)
    skew_plan, total_buckets = _find_hot_keys(rows, key)
    if not total_buckets:
        return _with_window_aggregates(rows, by, aggregates)
    flagged_df = _join_skew_plan(rows, skew_plan, key)
    regular_df = _with_window_aggregates(
        flagged_df.where(F.isnull("_parts")).select(*rows.columns), by, aggregates
    )
    skewed_df = flagged_df.where(F.isnotnull("_parts")).select(
        *rows.columns, F.struct(*by).alias("_group")
    )
    agg_lookup = Lookup(
        skewed_df.groupBy("_group").agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
    )
    return regular_df.unionByName(
        agg_lookup.attach(skewed_df, ["_group"]).drop("_group")
    )


def preaggregate_hot_groups(
    rows: DataFrame, by: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate_fn` to the rows of hot groups and leave other rows unchanged.

    Use this before an explicit repartition, where Spark does no map-side partial aggregation.
    """
    key = F.xxhash64(*by)
    skew_plan, total_buckets = _find_hot_keys(rows.select(*by), key)
    if not total_buckets:
        return rows
    regular_df, skewed_df = (
        rows.join(F.broadcast(skew_plan), key == F.col("_key"), how)
        for how in ("anti", "semi")
    )
    return regular_df.unionByName(aggregate_fn(skewed_df))


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a many-to-many inner or left join, splitting keys with large outputs into tiles.

    Both sides of such a key are salted, and each pair of left and right buckets forms one tile
    (a fragment-and-replicate join), so no task reads or writes much more than its share of rows.
    """
    key = _key_hash(on, left, right)
    skew_plan, num_tiles = _select_heaviest_keys(
        _build_tile_plan(left, right, key), F.col("_down") * F.col("_across")
    )
    if not num_tiles:
        return left.join(right, list(on), how)

    tile_keys = [*on, "_row", "_column"]
    num_partitions = min(
        max(num_tiles, get_shuffle_partitions(left.sparkSession)), _MAX_TILE_PARTITIONS
    )
    left_tiles = _join_skew_plan(left, skew_plan, key).select(
        *left.columns,
        "_paired",
        _part(left, "_down").alias("_row"),
        _explode_salts("_across").alias("_column"),
    )
    right_tiles = _join_skew_plan(right, skew_plan, key).select(
        *right.columns,
        F.lit(True).alias("_found"),
        _explode_salts("_down").alias("_row"),
        _part(right, "_across").alias("_column"),
    )
    joined_df = left_tiles.repartition(num_partitions, *tile_keys).join(
        right_tiles.repartition(num_partitions, *tile_keys).hint("merge"),
        tile_keys,
        how,
    )
    # Drop spurious unmatched rows: a tile may have no right rows even though the key matches in other tiles.
    is_valid = F.isnotnull("_found") | ~F.col("_paired").eqNullSafe(True)
    return joined_df.where(is_valid).drop("_row", "_column", "_paired", "_found")


def _with_window_aggregates(
    rows: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    key_columns = {
        f"_key_{i}": column
        for i, column in enumerate(_compact_key(rows.select(*by).schema))
    }
    # Pin the partition count: AQE coalesces by byte size and would give each task more of these narrow rows.
    partitioned_df = rows.withColumns(key_columns).repartition(
        get_shuffle_partitions(rows.sparkSession), *key_columns
    )
    # The hash only speeds up the sort, so compute it after the shuffle.
    window = Window.partitionBy(F.xxhash64(*key_columns), *key_columns)
    return partitioned_df.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    ).drop(*key_columns)


def _compact_key(schema: StructType) -> list[Column]:
    """Build an equivalent grouping key that concatenates string and integer columns into one escaped string.

    The shuffle row format pads each string and stores its offset and length, which compress poorly when
    lengths vary. Other types stay in separate columns because casting to string may not preserve equality.
    """
    string_columns, other_columns = [], []
    for field in schema:
        column = F.col(field.name)
        if field.dataType == StringType():
            string_columns.append(
                F.replace(
                    F.replace(column, F.lit("\\"), F.lit(r"\\")),
                    F.lit("|"),
                    F.lit(r"\|"),
                )
            )
        elif isinstance(field.dataType, IntegralType):
            string_columns.append(column.cast("string"))
        else:
            other_columns.append(column)
    if len(string_columns) < 2:
        return [F.col(name) for name in schema.names]
    return [
        F.concat_ws("|", *(F.coalesce(col, F.lit(r"\N")) for col in string_columns)),
        *other_columns,
    ]


def _find_hot_keys(
    rows: DataFrame, key: Column, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Return the keys whose total `weight` (default: row count) needs multiple salt buckets, and the bucket total."""
    rows_per_bucket = max(
        task_rows(rows.sparkSession) // _PARTS_PER_TASK, _SAMPLES_PER_PART
    )
    if weight is None:
        fraction = _SAMPLES_PER_PART / rows_per_bucket
        rows = rows.sample(fraction, seed=0)
        weight = F.lit(1 / fraction)
    skew_plan = rows.groupBy(key.alias("_key")).agg(
        F.ceil(F.sum(weight) / rows_per_bucket).alias("_parts")
    )
    return _select_heaviest_keys(skew_plan.where("_parts > 1"), F.col("_parts"))


def _build_tile_plan(left: DataFrame, right: DataFrame, key: Column) -> DataFrame:
    """Compute the salt bucket count on each side for keys that need more than one tile."""
    max_task_rows = task_rows(left.sparkSession)
    tile_side = (_OUTPUT_ROWS_PER_BUFFERED_ROW * max_task_rows) ** 0.5

    def count_buckets(row_count: Column, other_count: Column) -> Column:
        rows_per_bucket = F.least(
            F.lit(max_task_rows),
            tile_side * tile_side / F.least(other_count + 1, F.lit(tile_side)),
        )
        return F.greatest(F.ceil(row_count / rows_per_bucket), F.lit(1))

    keys_df = left.select(key.alias("_key"), F.lit(True).alias("left")).union(
        right.select(key, F.lit(False))
    )
    left_count = F.count_if("left")
    right_count = F.count_if(~F.col("left"))
    return (
        keys_df.groupBy("_key")
        .agg(
            count_buckets(left_count, right_count).alias("_down"),
            count_buckets(right_count, left_count).alias("_across"),
            (right_count > 0).alias("_paired"),
        )
        .where(F.col("_down") * F.col("_across") > 1)
    )


def _select_heaviest_keys(
    skew_plan: DataFrame, pieces: Column
) -> tuple[DataFrame, int]:
    """Limit the plan to the top `_MAX_HOT_KEYS` keys and return it with its total bucket or tile count."""
    materialized_plan, metrics = materialize_with_metrics(
        skew_plan, keys=F.count("*"), pieces=F.sum(pieces)
    )
    if metrics["keys"] > _MAX_HOT_KEYS:
        return _select_heaviest_keys(
            materialized_plan.orderBy(pieces.desc(), "_key").limit(_MAX_HOT_KEYS),
            pieces,
        )
    return materialized_plan, metrics["pieces"]


def _key_hash(on: Sequence[str], rows: DataFrame, other_df: DataFrame) -> Column:
    """Hash the join key, casting to a common type so equal keys hash identically on both sides."""
    common_schema = rows.select(*on).union(other_df.select(*on)).schema
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )


def _join_skew_plan(rows: DataFrame, skew_plan: DataFrame, key: Column) -> DataFrame:
    return rows.withColumn("_key", key).join(F.broadcast(skew_plan), "_key", "left")


def _part(rows: DataFrame, parts: str) -> Column:
    """Compute a salt that is stable across task retries. Hashing the input partition ID spreads duplicate rows."""
    hashable_columns = [
        field.name for field in rows.schema if not isinstance(field.dataType, MapType)
    ]
    return F.zeroifnull(
        F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_columns), F.col(parts))
    )


def _explode_salts(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(parts, F.lit(1)) - 1))


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes, using the JSON length for nested values."""
    size_bytes = F.lit(_FIELD_BYTES * (len(table.columns) + 1)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return size_bytes
