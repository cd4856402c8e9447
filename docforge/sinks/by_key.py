"""Copies of tables stored by key, for jobs that join or group the same rows several times.

Spark knows how such a copy is laid out, so joins and aggregations by that key read it in place and move
no rows between tasks. Writing it costs one shuffle, which pays off from the second use on.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from docforge.session import fresh_folder
from docforge.sinks import files

#: Stored bytes of the sources for each bucket, at most. A task reads one bucket, so this bounds its memory.
BUCKET_SOURCE_BYTES = 12 << 20


def bucket_count(spark: SparkSession, *frames: DataFrame) -> int:
    """As many buckets as the session has shuffle partitions, or more where the sources of ``frames`` are large."""
    sources = {unquote(f) for frame in frames for f in frame.inputFiles()}
    stored = sum(files.stored_bytes(spark, f) for f in sources)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(stored / BUCKET_SOURCE_BYTES))


@contextmanager
def stored_by_key(spark: SparkSession, key: str, *frames: DataFrame) -> Iterator[list[DataFrame]]:
    """The rows of ``frames``, all stored in the same hash buckets of ``key``, for use inside the block.

    The number of buckets grows with the sources, see :func:`bucket_count`. All rows of one key share a bucket,
    so combine the rows of very frequent keys first. The copies are removed at the end of the block: results that
    depend on them must have been written by then.
    """
    buckets, root = bucket_count(spark, *frames), fresh_folder(spark, "by_key")
    names = [f"by_key_{uuid.uuid4().hex}" for _ in frames]
    try:
        for name, frame in zip(names, frames, strict=True):
            (frame.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
             .option("path", f"{root}/{name}").option("compression", "zstd").saveAsTable(name))
        yield [spark.table(name) for name in names]
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        files.remove_own(spark, root)
