"""Small helpers for jobs that own folders of Parquet tables.

Writes go to folders the job was given. A table that must change atomically
is written as a new version folder and then published by writing a pointer
file, so a reader (or a restarted job) sees either the old or the new version,
never a half-written one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically (write a temporary file, then rename it into place)."""
    fs, p, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # One renaming step that replaces the old file, so that a stop at any point leaves one of the two.
    replace = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(replace, 1)
    options[0] = replace.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(p), options)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder."""
    fs, p, _ = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, without text files that a stop left half-written."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = (str(s.getPath().getName()) for s in fs.listStatus(p))
    return sorted(n for n in names if ".tmp-" not in n)


def new_version() -> str:
    """A folder name that no other write uses."""
    return f"v-{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, root: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
    """Write `df` as a new version under `root` and point `root/_current` at it."""
    version = new_version()
    path = f"{root}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_text(spark, f"{root}/_current", json.dumps({"version": version}))
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    text = read_text(spark, f"{root}/_current")
    if not text:
        return None
    return f"{root}/{json.loads(text)['version']}"
