"""Wide-column tables as long cell tables, with bulk put, get, scan, filter and delete.

A cell is ``(row_key, family, qualifier, version, value)``.  Instead of a
store with per-row calls, every operation is one relational job over the
whole table: the newest version is an aggregate, a row read is a semi join and
a pivot, a key range is a pushed-down filter (the table is stored sorted by
row key, so Parquet row-group statistics skip the rest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEY = ("row_key", "family", "qualifier")


def wide_to_cells(rows: DataFrame, key: str, family: str, columns: Sequence[str],
                  version: Column) -> DataFrame:
    """Turn wide rows into cell writes; column names become qualifiers."""
    stacked = rows.select(
        F.col(key).cast("string").alias("row_key"), version.alias("version"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("q"), F.col(c).cast("string").alias("v"))
                            for c in columns])).alias("c"))
    return stacked.select("row_key", F.lit(family).alias("family"), F.col("c.q").alias("qualifier"),
                          "version", F.col("c.v").alias("value"))


def _newest(writes: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the write that is largest in ``order``."""
    best = F.max(F.struct(*[F.col(c) for c in order], F.col("value").alias("__value")))
    return writes.groupBy(*key).agg(best.alias("__b")).select(
        *key, *[F.col(f"__b.{c}").alias(c) for c in order if c != "value"],
        F.col("__b.__value").alias("value"))


def put(writes: DataFrame, existing: DataFrame | None = None,
        tie_break: Sequence[str] = ("ts",)) -> DataFrame:
    """Merge writes into a cell table, keeping only each cell's newest version.

    Newest = largest version, then the ``tie_break`` columns, then the larger
    value.  Map-side partial aggregation keeps only one candidate per cell per
    task before the shuffle.
    """
    data = writes if existing is None else writes.unionByName(existing, allowMissingColumns=True)
    order = ["version", *tie_break, "value"]
    newest = _newest(data, CELL_KEY, order)
    return newest.select(*CELL_KEY, "version", "value")


def all_versions(writes: DataFrame, tie_break: Sequence[str] = ("ts",)) -> DataFrame:
    """One stored cell per (row, family, qualifier, version); equal versions keep the newest write."""
    newest = _newest(writes, (*CELL_KEY, "version"), [*tie_break, "value"])
    return newest.select(*CELL_KEY, "version", "value")


def get(cells: DataFrame, row_keys: DataFrame, qualifiers: Sequence[str]) -> DataFrame:
    """Chosen qualifiers of chosen rows, one column per qualifier (null if absent)."""
    chosen = cells.join(row_keys.select("row_key"), "row_key", "left_semi")
    values = (chosen.where(F.col("qualifier").isin(*qualifiers))
              .groupBy("row_key").pivot("qualifier", list(qualifiers)).agg(F.first("value")))
    return (row_keys.select("row_key").distinct().join(values, "row_key", "left")
            .select("row_key", *qualifiers))


def scan(cells: DataFrame, start: str | None = None, stop: str | None = None,
         key_pattern: str | None = None, limit: int = 0) -> DataFrame:
    """Cells of the rows with ``start <= row_key < stop`` matching a key pattern.

    ``limit`` keeps the first rows in key order (0 keeps all); it is a top-k
    over distinct keys followed by a semi join, never a full sort of cells.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    if key_pattern is not None:
        cond = cond & F.col("row_key").rlike(key_pattern)
    in_range = cells.where(cond)
    if limit:
        keys = in_range.select("row_key").distinct().orderBy("row_key").limit(limit)
        in_range = in_range.join(keys, "row_key", "left_semi")
    return in_range


def filter_rows(cells: DataFrame, tests: dict[str, Column], keep_missing: bool = True) -> DataFrame:
    """Rows whose cells pass every test, with their number of cells.

    ``tests`` maps a qualifier to a predicate on ``value``.  A row lacking a
    tested qualifier passes that test when ``keep_missing`` is true.
    """
    checks = []
    for qualifier, predicate in tests.items():
        outcome = F.bool_and(F.when(F.col("qualifier") == qualifier,
                                    F.coalesce(predicate, F.lit(False))))
        checks.append(F.coalesce(outcome, F.lit(keep_missing)))
    passed = checks[0] if checks else F.lit(True)
    for c in checks[1:]:
        passed = passed & c
    per_row = cells.groupBy("row_key").agg(F.count(F.lit(1)).alias("cells"), passed.alias("__ok"))
    return per_row.where("__ok").select("row_key", "cells")


def _anti_join_null_safe(cells: DataFrame, deletes: DataFrame, cols: Sequence[str]) -> DataFrame:
    d = deletes.select(*[F.col(c).alias(f"__d_{c}") for c in cols])
    cond = None
    for c in cols:
        eq = cells[c].eqNullSafe(d[f"__d_{c}"])
        cond = eq if cond is None else cond & eq
    return cells.join(d, cond, "left_anti")


def delete_newest(cells: DataFrame, qualifier: str) -> DataFrame:
    """Remove each row's newest version of one qualifier, exposing the previous one."""
    keys = [c for c in CELL_KEY if c in cells.columns]
    newest = (cells.where(F.col("qualifier") == qualifier)
              .groupBy(*keys).agg(F.max("version").alias("version")))
    return _anti_join_null_safe(cells, newest, [*keys, "version"])


def delete_version(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove named versions: ``deletes`` holds (row_key, family, qualifier, version)."""
    return _anti_join_null_safe(cells, deletes, [*CELL_KEY, "version"])


def import_log_lines(lines: DataFrame, col: str = "line", sep: str = "\t",
                     key_field: int = 2) -> tuple[DataFrame, DataFrame]:
    """Tab-separated log lines with an epoch-millisecond last field, as keyed cells.

    A line is good when it has 4 fields and the last is an integer.  The row
    key is ``field[key_field] + ':' + yyyyMMddHHmmss`` (UTC).  Returns the good
    lines' cells and a one-row count of malformed lines.
    """
    fields = F.split(F.col(col), sep, -1)
    millis = F.get(fields, F.lit(3))
    good = (F.size(fields) == 4) & F.coalesce(millis.rlike(r"^-?[0-9]+$"), F.lit(False)) & millis.try_cast("long").isNotNull()
    parsed = lines.select(good.alias("good"), fields.alias("f"))
    cells = parsed.where("good").select(
        F.concat(F.element_at("f", key_field), F.lit(":"),
                 F.date_format(F.timestamp_millis(F.element_at("f", 4).cast("long")),
                               "yyyyMMddHHmmss")).alias("row_key"),
        F.element_at("f", 1).try_cast("long").alias("event_id"),
        F.element_at("f", 3).alias("event_type"))
    malformed = parsed.agg(F.count_if(~F.col("good")).alias("malformed"))
    return cells, malformed
