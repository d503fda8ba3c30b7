"""Declared schemas for raw exports: select, rename, type, validate, quarantine.

A ``FieldSpec`` says where a clean column comes from, its type, whether it may
be NULL and whether it is a day-first time to parse. ``conform`` keeps the rows
that satisfy every rule; ``violations`` lists, for the other rows, each broken
rule with the raw value. Both are plain projections and filters, so they fuse
into the scan stage and never shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from cairn.functions.columns import is_day_first_time, parse_day_first


@dataclass(frozen=True)
class FieldSpec:
    raw: str
    clean: str
    dtype: str
    not_null: bool = False
    day_first_time: bool = False
    # Longest text accepted, in characters (None: no bound).
    max_length: int | None = None


def check_columns(raw: DataFrame, fields: list[FieldSpec]) -> None:
    """Fail when an allowed raw column is missing; names must match exactly."""
    missing = [f.raw for f in fields if f.raw not in raw.columns]
    if missing:
        raise ValueError(f"raw export lacks columns {missing}; it has {raw.columns}")


def raw_schema(fields: list[FieldSpec], extra: list[tuple[str, str]] = ()) -> StructType:
    """The schema to declare when reading a raw export (times arrive as text)."""
    out = [StructField(f.raw, _parse_datatype_string("string" if f.day_first_time else f.dtype), True) for f in fields]
    out += [StructField(n, _parse_datatype_string(t), True) for n, t in extra]
    return StructType(out)


def _value(f: FieldSpec) -> Column:
    raw = F.col(f"`{f.raw}`")
    if f.day_first_time:
        # Parsed times carry no seconds, so they are already whole seconds.
        return parse_day_first(raw.cast("string"))
    # A no-op on typed sources such as Parquet; text from CSV that is not a
    # value of the declared type becomes NULL here and is rejected below.
    return raw.try_cast(f.dtype)


def _typed(fields: list[FieldSpec]) -> list[Column]:
    return [_value(f).alias(f.clean) for f in fields]


def _rules(fields: list[FieldSpec]) -> list[tuple[FieldSpec, Column]]:
    """(field, reason) pairs where reason is NULL when the rule holds.

    Reasons: 'null' for a NULL in a NOT NULL column, 'invalid_time' for a time
    that is not a valid day-first time, 'invalid_value' for text that is not a
    value of the declared type, 'too_long' for text beyond ``max_length``.
    """
    out = []
    for f in fields:
        raw = F.col(f"`{f.raw}`")
        missing = F.lit("null") if f.not_null else F.lit(None)
        invalid = F.lit("invalid_time") if f.day_first_time else F.lit("invalid_value")
        bad = ~is_day_first_time(raw.cast("string")) if f.day_first_time else _value(f).isNull()
        reason = F.when(raw.isNull(), missing).when(bad, invalid)
        if f.max_length is not None:
            reason = reason.when(F.length(raw.cast("string")) > f.max_length, F.lit("too_long"))
        out.append((f, reason))
    return out


def valid_row(fields: list[FieldSpec]) -> Column:
    """True when a raw row breaks no rule."""
    checks = [reason.isNull() for _, reason in _rules(fields)]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


# A value of each type that stands in when Spark must be told a column is never NULL.
def _filler(dtype: str) -> Column:
    literals = {"bigint": "CAST(0 AS BIGINT)", "int": "0", "double": "CAST(0 AS DOUBLE)", "string": "''",
                "timestamp_ntz": "TIMESTAMP_NTZ'1970-01-01 00:00:00'"}
    return F.expr(literals[dtype])


def conform(raw: DataFrame, fields: list[FieldSpec]) -> DataFrame:
    """Clean rows: allowed columns only, clean names and types, NOT NULL columns non-nullable."""
    check_columns(raw, fields)
    typed = raw.filter(valid_row(fields)).select(_typed(fields))
    # The rows kept have a value in every NOT NULL column, so the coalesce never
    # takes its filler; it only lets Spark mark the column non-nullable, which
    # writers (Parquet, JDBC) turn into NOT NULL declarations.
    return typed.select([
        F.coalesce(F.col(f.clean), _filler(f.dtype)).alias(f.clean) if f.not_null
        else F.col(f.clean)
        for f in fields])


def violations(raw: DataFrame, fields: list[FieldSpec], table_name: str) -> DataFrame:
    """One row per rejected raw row and broken rule: table_name, column_name, raw_value, reason."""
    check_columns(raw, fields)
    checks = _rules(fields)
    if not checks:
        return raw.sparkSession.createDataFrame([], "table_name string, column_name string, raw_value string, reason string")
    found = F.array(*[
        F.when(reason.isNotNull(), F.struct(F.lit(f.clean).alias("column_name"),
                                           F.col(f"`{f.raw}`").cast("string").alias("raw_value"),
                                           reason.alias("reason")))
        for f, reason in checks])
    # Most rows break no rule; the cheap row check drops them before any array is built.
    return (raw.filter(~valid_row(fields))
            .select(F.explode(F.filter(found, lambda x: x.isNotNull())).alias("v"))
            .select(F.lit(table_name).alias("table_name"), "v.column_name", "v.raw_value", "v.reason"))
