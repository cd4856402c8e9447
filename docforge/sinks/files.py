"""Small file-system steps on any Hadoop-compatible store (HDFS, object stores, local)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder this run wrote into its final place; fails if ``dst`` already exists."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that must not exist yet.

    The text is written to a hidden temporary name and then renamed, so readers never see a
    partial file; if another writer created ``path`` first, this raises ``FileExistsError``.
    HDFS refuses a rename onto an existing file, which makes the check atomic there; on a local
    file system the file is published with a hard link, which also fails if the name exists.
    """
    folder, name = path.rsplit("/", 1)
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    fs, t = _fs_path(spark, tmp)
    out = fs.create(t, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    _, d = _fs_path(spark, path)
    if fs.getScheme() == "file":
        _link_local(spark, fs, t, d, path)
        return
    if fs.exists(d) or not fs.rename(t, d):
        fs.delete(t, False)
        raise FileExistsError(path)


def _link_local(spark: SparkSession, fs, tmp, dst, path: str) -> None:
    jvm = spark.sparkContext._jvm
    source = fs.pathToFile(tmp).toPath()
    target = fs.pathToFile(dst).toPath()
    try:
        jvm.java.nio.file.Files.createLink(target, source)
    except Exception as exc:
        if "FileAlreadyExists" in str(exc):
            raise FileExistsError(path) from exc
        raise
    finally:
        fs.delete(tmp, False)
