"""JSON-lines export in bounded batches, for bulk loading into a search index elsewhere.

Each output file is one write batch: at most ``batch_rows`` documents and, when
``batch_bytes`` is set, at most that many bytes of text (a single larger document forms a batch
of its own). The export is written to a staging folder and moved into place only after Spark
has committed every file, so the target folder is either complete or absent.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from docforge.operators.documents import KEEP_NULLS
from docforge.sinks import files

DEFAULT_BATCH_ROWS = 1000
#: Byte cap of one bulk-write batch of the hierarchy collection: 5 MB.
HIERARCHY_BATCH_BYTES = 5_000_000


def document_lines(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """One JSON text line per document, NULL fields kept.

    Without an id the line is the document object. With ``id_col`` it is
    ``{"docId": <id>, "doc": {...}}``, so a loader can use the id as the document id.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    if id_col is None:
        return df.select(F.to_json(doc, KEEP_NULLS).alias("value"))
    wrapped = F.struct(F.col(f"`{id_col}`").alias("docId"), doc.alias("doc"))
    return df.select(F.to_json(wrapped, KEEP_NULLS).alias("value"))


def _packer_factory():
    """Build the packing functions inside a function scope.

    Spark ships such functions to Python workers by value, so the workers need only numpy and
    pandas, not this package.
    """

    def pack_batches(sizes: np.ndarray, batch_rows: int, batch_bytes: int, start_batch: int = 0,
                     open_rows: int = 0, open_bytes: int = 0) -> tuple[np.ndarray, int, int, int]:
        """Greedy batch numbers for consecutive line sizes under a row cap and a byte cap.

        A line that would overflow the open batch starts a new one; a line larger than the byte
        cap forms a batch of its own. Boundaries are found with binary searches over cumulative
        sizes, so the Python loop runs once per batch, not once per line. Returns the batch
        numbers and the state of the last, still open batch (number, rows, bytes).
        """
        n = len(sizes)
        out = np.empty(n, dtype=np.int64)
        cum = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        batch, rows, used, i = start_batch, open_rows, open_bytes, 0
        while i < n:
            room_rows = batch_rows - rows
            fits_bytes = int(np.searchsorted(cum, cum[i] + (batch_bytes - used), side="right")) - 1 - i
            take = min(room_rows, fits_bytes, n - i)
            if take <= 0:
                if rows == 0:
                    take = 1
                else:
                    batch, rows, used = batch + 1, 0, 0
                    continue
            out[i:i + take] = batch
            rows += take
            used += int(cum[i + take] - cum[i])
            i += take
            if i < n:
                batch, rows, used = batch + 1, 0, 0
        return out, batch, rows, used

    def greedy_batches(batch_rows: int, batch_bytes: int):
        """Number the consecutive rows of one partition into batches under both caps.

        Rows carry their size in ``__bytes``; the output keeps every other column and adds
        ``batch``.
        """

        def assign(frames):
            batch, rows, used = 0, 0, 0
            for part in frames:
                sizes = part.column("__bytes").to_numpy(zero_copy_only=False)
                numbers, batch, rows, used = pack_batches(sizes, batch_rows, batch_bytes, batch, rows, used)
                yield part.drop_columns(["__bytes"]).append_column("batch", pa.array(numbers, pa.int64()))

        return assign

    return pack_batches, greedy_batches


pack_batches, _greedy_batches = _packer_factory()


def assign_batches(sized: DataFrame, batch_rows: int, batch_bytes: int) -> DataFrame:
    """Add ``batch``: consecutive rows of each partition packed under a row and a byte cap.

    ``sized`` carries each row's size in ``__bytes`` (dropped from the result). Nothing is
    shuffled; the packing reads only the sizes and passes every other column on as it is.
    """
    fields = [f for f in sized.schema.fields if f.name != "__bytes"]
    schema = StructType(fields + [StructField("batch", LongType(), False)])
    return sized.mapInArrow(_greedy_batches(batch_rows, batch_bytes), schema)


def document_bytes_column(df: DataFrame):
    """Size of each row as a JSON document line (NULL fields included), in UTF-8 bytes."""
    return (F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), KEEP_NULLS)) + 1
            ).cast("long")


def write_json_lines(spark: SparkSession, lines: DataFrame, path: str, *,
                     batch_rows: int = DEFAULT_BATCH_ROWS, batch_bytes: int | None = None) -> str:
    """Write a ``value`` text column as JSON-lines files under ``path``; returns ``path``.

    Without a byte cap Spark's own per-file row limit makes the batches. With one, the lines of
    each partition are packed greedily in order (an Arrow-batched pandas step that only sums
    sizes), and every batch is written as one file of its own. Nothing is shuffled.
    """
    staging = f"{path.rstrip('/')}.__staging-{uuid.uuid4().hex}"
    try:
        if batch_bytes is None:
            lines.select("value").write.option("maxRecordsPerFile", batch_rows).text(staging)
        else:
            sized = lines.select("value", (F.octet_length("value") + 1).cast("long").alias("__bytes"))
            packed = assign_batches(sized, batch_rows, batch_bytes)
            packed.write.partitionBy("batch").option("maxRecordsPerFile", batch_rows).text(staging)
        files.rename(spark, staging, path)
    except BaseException:
        if files.exists(spark, staging):
            files.remove_own(spark, staging)
        raise
    return path


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an export folder as a ``value`` column (batch folders are flattened)."""
    return spark.read.option("recursiveFileLookup", "true").text(path).select("value")
