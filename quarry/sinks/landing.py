"""Landing tables as Parquet folders named by environment, source and table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def landing_path(root: str, env: str, source: str, table: str) -> str:
    return f"{root.rstrip('/')}/{env}/{source}/{table}"


def _normalise(path: str) -> str:
    """The path without scheme and host, as either may be left to the defaults."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path.rstrip("/"))


def reads_from(df: DataFrame, path: str) -> bool:
    """Whether any file ``df`` reads lies under ``path``."""
    target = _normalise(path) + "/"
    return any(_normalise(f).startswith(target) or _normalise(f) + "/" == target
               for f in df.inputFiles())


def overwrite_parquet(df: DataFrame, path: str) -> int:
    """Replace the Parquet folder at ``path`` with ``df`` and return the row
    count, measured during the write (one pass, no separate count job).

    Refuses to overwrite a folder the same plan reads, since the overwrite
    would delete its own input.
    """
    if reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: the job reads from it")
    obs = Observation("landed")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def land_parquet(df: DataFrame, root: str, env: str, source: str, table: str,
                 skip_empty: bool = False) -> tuple[str, int]:
    """Land ``df`` at root/env/source/table, replacing what was there.

    With ``skip_empty`` an empty input leaves the folder untouched (an
    overwrite with no rows would erase the previous landing) and returns 0.
    """
    path = landing_path(root, env, source, table)
    if skip_empty and df.isEmpty():
        return path, 0
    return path, overwrite_parquet(df, path)
