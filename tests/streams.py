"""Helpers for stream tests: stage a table as several files of a landing folder."""

from __future__ import annotations

import os
import tempfile


def stage(spark, base: str, name: str, parts: int, order: str | None = None, root: str | None = None) -> str:
    """Copy one table into ``parts`` files under a fresh folder; returns the folder root."""
    root = root or tempfile.mkdtemp(prefix="stage-")
    df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    if order:
        df = df.repartitionByRange(parts, order)
    else:
        df = df.repartition(parts)
    df.write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


def stage_halves(spark, base: str, name: str, order: str):
    """Two landing folders: the first holds the first half of the table's files, the
    second all of them (in ``order``), to simulate a stop and a restart."""
    full = stage(spark, base, name, 4, order)
    files = sorted(f for f in os.listdir(os.path.join(full, f"{name}.parquet")) if f.endswith(".parquet"))
    half = tempfile.mkdtemp(prefix="stage-half-")
    os.makedirs(os.path.join(half, f"{name}.parquet"))
    for f in files[:2]:
        os.link(os.path.join(full, f"{name}.parquet", f), os.path.join(half, f"{name}.parquet", f))
    return half, full
