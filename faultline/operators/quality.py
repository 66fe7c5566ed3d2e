"""Data-quality checks: required columns, unique keys and schema drift."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The checks of each layer: columns without nulls, and whether ids are unique.
NOT_NULL = {
    "history": ("id", "is_valid", "valid_from", "hash_value"),
    "staging": ("id", "valid_from", "hash_value"),
    "current": ("id",),
    "mart": ("id",),
}
UNIQUE = {"current", "mart"}


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per checked column: its null count and whether it passed.
    All columns are counted in a single aggregate over one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column_name", "null_count")
    return stacked.select(F.lit(table_name).alias("table_name"), "column_name",
                          F.col("null_count").cast("long").alias("null_count"),
                          (F.col("null_count") == 0).alias("passed"))


def duplicate_keys(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Non-null keys that occur in more than one row, with their row count."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1")
            .select(F.lit(table_name).alias("table_name"), F.col(key).alias("id"), "n"))


def _member(name: str) -> str:
    """A member's step in a variant path, in quotes that the name doesn't hold."""
    return f'["{name}"]' if "'" in name else f"['{name}']"


def _walk(struct: T.StructType, name: str, path: str) -> Iterator[tuple[str, str, T.DataType]]:
    """Name, path and type of every member of a merged schema, at any depth."""
    for field in struct.fields:
        own, at = f"{name}_{field.name}" if name else field.name, path + _member(field.name)
        yield own, at, field.dataType
        if isinstance(field.dataType, T.StructType):
            yield from _walk(field.dataType, own, at)


def member_names(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct flattened member names of JSON objects in ``line_col``.

    Object members are joined with ``_``; arrays and scalars are leaves, at any
    depth.  One pass merges the schemas of all lines.  Members that are objects
    in some lines and something else in others are entered in a further pass; a
    last one finds those that are null in some lines, which are leaves there.
    """
    values = lines.select(F.try_parse_json(line_col).alias("value"))
    names, objects, entered = set(), [], [("", "$")]
    while entered:
        members = [F.try_variant_get("value", path, "variant") for _, path in entered]
        merged = values.agg(*(F.schema_of_variant_agg(F.when(F.schema_of_variant(m).startswith("OBJECT"), m))
                              for m in members)).first()
        found = [leaf for (name, path), schema in zip(entered, merged) if schema.startswith("OBJECT")
                 for leaf in _walk(T.DataType.fromDDL(schema.replace("OBJECT<", "STRUCT<")), name, path)]
        objects += [(name, path) for name, path, kind in found if isinstance(kind, T.StructType)]
        names |= {name for name, _, kind in found if not isinstance(kind, T.StructType)}
        entered = [(name, path) for name, path, kind in found if isinstance(kind, T.VariantType)]
    if objects:
        nulls = values.agg(*(F.bool_or(F.is_variant_null(F.try_variant_get("value", path, "variant")))
                             for _, path in objects)).first()
        names |= {name for (name, _), null in zip(objects, nulls) if null}
    return lines.sparkSession.createDataFrame([(name,) for name in sorted(names)], "column_name string")


def drift(source_names: DataFrame, target_names: Sequence[str]) -> DataFrame:
    """Names on exactly one side: 'added' (source only) or 'missing' (target only).

    ``source_names`` is a one-column (``column_name``) DataFrame of distinct names.
    """
    spark = source_names.sparkSession
    target = spark.createDataFrame([(n,) for n in target_names], "column_name string")
    added = source_names.join(target, "column_name", "left_anti").withColumn("change", F.lit("added"))
    missing = target.join(source_names, "column_name", "left_anti").withColumn("change", F.lit("missing"))
    return added.unionByName(missing)


def check_layer(df: DataFrame, layer: str) -> tuple[int, bool]:
    """Row count and whether the layer's checks pass, in one job.

    Where ids must be unique, rows are first counted per id (partially on the
    map side).  Other layers are only counted, which needs no shuffle of ids.
    """
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in NOT_NULL[layer]]
    counted = [F.count(F.lit(1)).alias("n"), *nulls]
    if layer in UNIQUE:
        df, counted = df.groupBy("id").agg(*counted), [
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
            *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"_null_{c}") for c in NOT_NULL[layer]],
            F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).alias("_repeated")]
    total = df.agg(*counted).first().asDict()
    return int(total.pop("n")), not any(total.values())
