"""Documents written in whatever format, save mode and options a deployment configures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_documents(df: DataFrame, fmt: str, target: str | None = None, *, mode: str = "errorifexists",
                    options: Mapping[str, str] | None = None) -> None:
    """Write ``df`` with any data source of the session.

    ``target`` is the path for file formats; connectors that take their destination from
    ``options`` need none.
    """
    df.write.format(fmt).mode(mode).options(**dict(options or {})).save(target)
