"""A 64-bit fingerprint of a row's payload, used for change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_mask(columns: Sequence[str]) -> Column:
    """A bit mask with bit i set when column i is null.

    ``xxhash64`` skips null inputs, so without the mask ``(null, 'a')`` and
    ``('a', null)`` would hash alike, and so would null and a missing value.
    """
    mask = F.lit(0).cast("long")
    for i, name in enumerate(columns):
        mask = mask.bitwiseOR(F.when(F.col(name).isNull(), F.lit(1 << i)).otherwise(F.lit(0)))
    return mask


def fingerprint(columns: Sequence[str]) -> Column:
    """xxhash64 over the null mask and the columns in order.

    Equal payloads (null equal to null) give equal values; null and '' differ;
    moving a value to a neighbouring column changes the mask or the chain of
    per-column hashes.  Distinct payloads collide only by 64-bit chance.
    """
    if len(columns) > 63:
        raise ValueError("a fingerprint covers at most 63 columns")
    return F.xxhash64(null_mask(columns), *[F.col(c) for c in columns])
