"""Lookup tables of a model: exact repeats once, and keys that map to two rows.

A lookup whose key maps to two different rows would multiply fact rows in a
left join and double count every unit. Such keys are found here and handled
by one of three policies:

- ``"quarantine"`` (default): the conflicting key's rows are set aside and
  reported; fact rows of that key find no match, as if the row were missing.
- ``"reject_model"``: every row of a model with a conflicting key is set aside.
- ``"error"``: the job fails, naming the first conflicting key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLICIES = ("quarantine", "reject_model", "error")


def key_text(keys: Sequence[str]) -> Column:
    """Readable 'name=value, ...' text of a key; null values print as NULL."""
    parts = []
    for k in keys:
        parts.append(F.lit(f"{k}="))
        parts.append(F.coalesce(F.col(k).cast("string"), F.lit("NULL")))
        parts.append(F.lit(", "))
    return F.concat(*parts[:-1])


def per_key(lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key (null keys are equal) with ``__row`` and ``__conflict``.

    A single aggregate with partial aggregation: the smallest and largest of
    the key's row values agree exactly when all its rows are copies of one
    row, so repeated rows count once and a key with two different rows is
    flagged, in one shuffle.
    """
    values = [c for c in lookup.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in values])
    return lookup.groupBy(*keys).agg(
        F.min(row).alias("__row"),
        F.max(row).alias("__max"),
        F.count(F.lit(1)).alias("__rows"),
    ).withColumn("__conflict", ~F.col("__row").eqNullSafe(F.col("__max")))


def _rows(per: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in lookup.columns if c not in keys]
    return per.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values]).select(*lookup.columns)


def conflicts(lookup: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """(lookup, model_id, key, rows): keys of ``lookup`` that map to two or more different rows.

    ``rows`` counts the key's rows, repeated copies included.
    """
    flagged = per_key(lookup, keys).filter(F.col("__conflict"))
    model = F.col("model_id") if "model_id" in lookup.columns else F.lit(None).cast("string")
    return flagged.select(
        F.lit(name).alias("lookup"),
        model.alias("model_id"),
        key_text(keys).alias("key"),
        F.col("__rows").cast("bigint").alias("rows"),
    )


def resolve(lookup: DataFrame, keys: Sequence[str], name: str, policy: str) -> DataFrame:
    """Lookup rows with one row per key, following ``policy``.

    Under ``"quarantine"`` and ``"reject_model"`` conflicting keys are removed
    here (the model-level part of ``"reject_model"`` is applied to the fact by
    the caller). Under ``"error"`` evaluation fails on the first conflict.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown conflict policy {policy!r}; use one of {POLICIES}")
    per = per_key(lookup, keys)
    if policy == "error":
        message = F.concat(F.lit(f"{name}: key maps to two different rows: "), key_text(keys))
        per = per.filter(F.when(F.col("__conflict"), F.raise_error(message)).isNull())
    else:
        per = per.filter(~F.col("__conflict"))
    return _rows(per, lookup, keys)
