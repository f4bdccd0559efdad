"""Small text files on any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a file; None when there is none."""
    at, files = _path(spark, path)
    if not files.exists(at):
        return None
    source = files.open(at)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a file so that readers find either the old text or the whole new one."""
    jvm = spark.sparkContext._jvm
    new, files = _path(spark, f"{path}.new")
    out = files.create(new, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(new), files.makeQualified(_path(spark, path)[0]), options)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a table's first partition column, from its folder names."""
    at, files = _path(spark, path)
    if not files.exists(at):
        return []
    names = [f.getPath().getName() for f in files.listStatus(at)]
    return [n.split("=", 1)[1] for n in names if n.startswith(f"{column}=")]
