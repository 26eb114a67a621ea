"""Relational building blocks: projections, filters, joins, aggregates and unions.

Every function maps DataFrames to a DataFrame and works the same on batch and streaming inputs,
except where a docstring says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import field_at, split_tokens, to_int


def from_collection(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A small in-code list of values or tuples as a DataFrame with a declared schema."""
    return spark.createDataFrame([tuple(r) if isinstance(r, (list, tuple)) else (r,) for r in rows],
                                 schema)


def project(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Keep, rename or reorder columns."""
    return df.select(*columns)


def apply_schema(df: DataFrame, names: Sequence[str], types: Sequence[str] | None = None) -> DataFrame:
    """Name positional columns and cast them to the given SQL types."""
    renamed = df.toDF(*names)
    if types is None:
        return renamed
    return renamed.select(*[F.col(n).cast(t).alias(n) for n, t in zip(names, types)])


def map_column(df: DataFrame, source: str, target: str, factor: int = 2) -> DataFrame:
    """Add ``target = source * factor`` computed in 64 bits, so 32-bit inputs cannot overflow."""
    return df.withColumn(target, F.col(source).cast("bigint") * F.lit(factor).cast("bigint"))


def filter_at_least(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows whose ``column`` is at least ``threshold``; null values never pass."""
    return df.where(F.col(column) >= F.lit(threshold))


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly. Values are bound as literals, so quotes
    in them need no escaping; an empty list keeps no rows and null never matches."""
    distinct = list(dict.fromkeys(values))
    return df.where(F.col(column).isin(distinct))


def lookup(spark: SparkSession, view: str, key_column: str, key, columns: Sequence[str]) -> DataFrame:
    """Rows of a named view whose key equals ``key``, the key bound as a query parameter.

    The value never becomes part of the SQL text; it reaches the scan as a pushed filter.
    """
    cols = ", ".join(f"`{c}`" for c in columns)
    return spark.sql(f"SELECT {cols} FROM `{view}` WHERE `{key_column}` = :key", args={"key": key})


def key_by(df: DataFrame, key: str, expression: Column) -> DataFrame:
    """Add a key column derived from the row, keeping every other column."""
    return df.withColumn(key, expression)


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Equi-join; repeated keys on both sides multiply rows and null keys never match."""
    return left.join(right, on, "inner")


def left_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Every left row, with the right columns where the key matches (null otherwise)."""
    return left.join(right, on, "left")


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left rows whose key appears on the right, each once however many matches it has."""
    return left.join(right, on, "left_semi")


def flagged_keys(flags: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct keys listed with a true flag (null and false flags do not count)."""
    return flags.where(F.col(flag)).select(key).distinct()


def exclude_flagged(df: DataFrame, df_key: Column, flags: DataFrame, key: str, flag: str) -> DataFrame:
    """Drop rows whose key is listed with a true flag; rows without a key pass.

    An anti join against the distinct flagged keys, so repeated list entries can neither duplicate
    nor resurrect a row.
    """
    listed = flagged_keys(flags, key, flag).withColumnRenamed(key, "_flagged_key")
    return df.join(listed, df_key == F.col("_flagged_key"), "left_anti")


def mark_flagged(df: DataFrame, df_key: Column, flags: DataFrame, key: str, flag: str,
                 flag_out: str = "blocked") -> DataFrame:
    """Add a boolean ``flag_out``: true when the row's key is listed with a true flag.

    A left join against the distinct flagged keys, so each input row comes out exactly once.
    """
    listed = flagged_keys(flags, key, flag).select(F.col(key).alias("_flagged_key"), F.lit(True).alias("_flagged"))
    joined = df.join(listed, df_key == F.col("_flagged_key"), "left")
    return joined.withColumn(flag_out, F.coalesce(F.col("_flagged"), F.lit(False))) \
                 .drop("_flagged_key", "_flagged")


def total(df: DataFrame, column: str, alias: str = "total") -> DataFrame:
    """One row: the 64-bit sum of ``column`` (null when there are no non-null values)."""
    return df.agg(F.sum(F.col(column).cast("bigint")).alias(alias))


def count_by_key(df: DataFrame, keys: str | Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per key, combined inside each partition before the shuffle."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def value_counts(df: DataFrame, key: str, value: str, alias: str = "count") -> DataFrame:
    """``(key, value, count)``: how often each non-null value occurs per key - the run-length form
    of ``group_values``, which stays small however many rows a key has."""
    return df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias(alias))


def group_values(df: DataFrame, key: str, value: str, alias: str = "values") -> DataFrame:
    """All values of each key as an ascending list, duplicates kept.

    Values are first counted per (key, value) - a partial aggregate that shrinks skewed keys to one
    row per distinct value - and only those counts are shuffled and expanded again into the list.
    The expanded list of one key is still a single row: for keys with billions of rows keep the
    ``value_counts`` form instead.
    """
    counted = value_counts(df, key, value, "_n")
    pairs = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
    expanded = F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return counted.groupBy(key).agg(expanded.alias(alias))


def observed_total(df: DataFrame, column: str, name: str = "observed_total",
                   alias: str = "total") -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged while summing ``column`` as a side result of the same pass.

    Returns the DataFrame to consume and an ``Observation``; once an action on the DataFrame has
    finished, ``observation.get[alias]`` holds the 64-bit total.
    """
    observation = Observation(name)
    return df.observe(observation, F.sum(F.col(column).cast("bigint")).alias(alias)), observation


def union_all(*frames: DataFrame, target_type: str = "string") -> DataFrame:
    """Concatenate one-column inputs, duplicates kept, casting each to a common type.

    Mixed types (text with integers) are cast to ``target_type`` explicitly, since an implicit
    union would try to cast text to numbers. Columns take the first input's name.
    """
    name = frames[0].columns[0]
    aligned = [f.select(F.col(f.columns[0]).cast(target_type).alias(name)) for f in frames]
    out = aligned[0]
    for f in aligned[1:]:
        out = out.unionByName(f)
    return out


def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep ``df`` for reuse by several actions; call ``release`` when done."""
    return df.persist(level)


def release(df: DataFrame) -> None:
    """Drop a kept DataFrame from memory and disk."""
    df.unpersist()


def parse_fields(df: DataFrame, column: str, fields: Sequence[tuple[str, int, str]],
                 keep: Sequence[str] = (), on_malformed: str = "null") -> DataFrame:
    """Split a text column at single spaces (Java rules) and take typed fields by position.

    ``fields`` lists ``(name, position, type)`` with type ``"string"`` or ``"int"``; integers are
    strict (see ``strict_int``). ``on_malformed``: ``"null"`` keeps bad lines with null fields,
    ``"drop"`` removes lines with a missing or bad field, ``"fail"`` raises on the first one.
    """
    tokens = split_tokens(column)
    policy = "fail" if on_malformed == "fail" else "null"
    cols = []
    for name, position, type_name in fields:
        value = field_at(tokens, position)
        if type_name == "int":
            value = to_int(value, on_malformed=policy)
            if on_malformed == "fail":
                value = F.when(field_at(tokens, position).isNull(),
                               F.raise_error(F.lit(f"missing field {position}")).cast("int")).otherwise(value)
        cols.append(value.alias(name))
    out = df.select(*keep, *cols)
    if on_malformed == "drop":
        out = out.dropna(subset=[name for name, _, _ in fields])
    return out


def explode_tokens(df: DataFrame, column: str, alias: str = "token", keep: Sequence[str] = (),
                   with_position: bool = False) -> DataFrame:
    """One row per single-space token of ``column`` (Java split rules), optionally with position."""
    if with_position:
        return df.select(*keep, F.posexplode(split_tokens(column)).alias("position", alias))
    return df.select(*keep, F.explode(split_tokens(column)).alias(alias))


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str,
                   args: dict | None = None) -> DataFrame:
    """Register DataFrames as temporary views and run SQL over them; values in ``args`` are bound
    as named parameters (``:name``) rather than pasted into the text."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql, args=args)


def join_tables(spark: SparkSession, left: str, right: str, on: str | Sequence[str],
                condition: Column | None = None) -> DataFrame:
    """Join two catalog tables by name on equal keys and filter the result."""
    joined = spark.table(left).join(spark.table(right), on, "inner")
    return joined.where(condition) if condition is not None else joined


def preview(df: DataFrame, order: Sequence[Column], n: int = 20, show: bool = True) -> list:
    """The first ``n`` rows in ``order`` (a take-ordered, not a full sort), printed when ``show``."""
    best = df.orderBy(*order).limit(n)
    if show:
        best.show(n, truncate=False)
    return best.collect()


#: As many rows as one task should hold at a time.
ROWS_PER_TASK = 400_000


def spread(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """Shuffle ``df`` by ``columns`` into partitions of about :data:`ROWS_PER_TASK` of its ``rows``.

    Without a number, Spark keeps the count of partitions of the session and merges small ones by their
    compressed size, so that sorting and grouping them takes more memory as the input grows.
    """
    return df.repartition(max(1, -(-rows // ROWS_PER_TASK)), *columns)
