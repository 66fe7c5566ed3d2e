"""Flattening and conforming scanned features to the flat load schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline import schemas


def _flat_columns(dtype: T.StructType, prefix: str, parent: Column | None) -> list[Column]:
    out: list[Column] = []
    for field in dtype.fields:
        col = F.col(field.name) if parent is None else parent[field.name]
        name = field.name if not prefix else f"{prefix}_{field.name}"
        if isinstance(field.dataType, T.StructType):
            out.extend(_flat_columns(field.dataType, name, col))
        else:
            out.append(col.alias(name))
    return out


def flatten_nested(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One ``select`` that flattens every struct, joining names with ``_``.

    Arrays stay intact.  Columns named in ``keep`` pass through unflattened.
    """
    keep = list(keep)
    rest = T.StructType([f for f in df.schema.fields if f.name not in keep])
    return df.select(*[F.col(k) for k in keep], *_flat_columns(rest, "", None))


def split_coordinates(df: DataFrame, array_col: str = "geometry_coordinates",
                      prefix: str = "geometry") -> DataFrame:
    """Array positions 0, 1, 2 become longitude, latitude and altitude.

    ``get`` yields null for a missing position, so a two-element array or a
    null geometry gives nulls rather than an error; extra positions are ignored.
    """
    arr = F.col(array_col)
    return df.withColumns({
        f"{prefix}_longitude": F.get(arr, 0),
        f"{prefix}_latitude": F.get(arr, 1),
        f"{prefix}_altitude": F.get(arr, 2),
    }).drop(array_col)


def conform(df: DataFrame, lineage: Sequence[str] = ("path",),
            fields: Sequence[tuple[str, T.DataType]] = tuple(schemas.FLAT_FIELDS),
            required: Sequence[str] = (schemas.KEY,)) -> DataFrame:
    """Order to the flat schema, drop extra columns, add missing ones as nulls,
    cast, and reject rows whose required columns are null."""
    present = set(df.columns)
    cols = [F.col(c) for c in lineage]
    for name, dtype in fields:
        cols.append((F.col(name).cast(dtype) if name in present
                     else F.lit(None).cast(dtype)).alias(name))
    out = df.select(*cols)
    for name in required:
        out = out.where(F.col(name).isNotNull())
    return out


def conform_features(scanned: DataFrame, lineage: Sequence[str] = ("path",)) -> DataFrame:
    """Flatten, split coordinates and conform a scan to the 32 flat columns."""
    flat = flatten_nested(scanned, keep=lineage)
    return conform(split_coordinates(flat), lineage=lineage)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Nulls in the order tuple rank lowest.  ``max_by`` aggregates partially on
    the map side, so each task ships at most one row per key it holds and a
    hot key cannot pile all of its rows into one reducer.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*")
