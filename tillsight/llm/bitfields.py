"""Fields of bits that tell tasks which 64-bit hashes matter, in a size that doesn't depend on the corpus.

A hash can share its bit with others, so a marked hash may still be one that doesn't
matter; an unmarked one never matters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_BITS = 1 << 25


def bit_fields(hashes: DataFrame, column: str, *conditions: Column) -> list[np.ndarray]:
    """For each condition, the field of the values of a long column in rows that meet it; at most one row per 64 bits reaches the driver."""
    slot = F.col(column).bitwiseAND(F.lit(FIELD_BITS - 1))
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    slots = hashes.select(F.shiftright(slot, 6).alias("word"), *[F.when(c, bit).alias(f"bits_{k}") for k, c in enumerate(conditions)])
    rows = slots.groupBy("word").agg(*[F.coalesce(F.bit_or(f"bits_{k}"), F.lit(0)).alias(f"bits_{k}") for k in range(len(conditions))]).toArrow()
    fields = []
    for k in range(len(conditions)):
        field = np.zeros(FIELD_BITS // 64, np.uint64)
        field[rows.column("word").to_numpy()] = rows.column(f"bits_{k}").to_numpy().view(np.uint64)
        fields.append(field)
    return fields


def bit_field(hashes: DataFrame, column: str) -> np.ndarray:
    """The field of all values of a long column."""
    return bit_fields(hashes, column, F.lit(True))[0]


def marked(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the field marks each of these unsigned hashes."""
    slots = hashes & np.uint64(FIELD_BITS - 1)
    return (field[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) != 0
