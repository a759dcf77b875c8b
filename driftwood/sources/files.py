"""Reading and writing tables in the formats the jobs exchange: Parquet, JSON lines, CSV and TSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_FORMATS = {"parquet": "parquet", "json": "json", "jsonl": "json", "csv": "csv", "tsv": "csv"}


def table_path(root: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def read_table(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: StructType | str | None = None,
    on_empty: str = "error",
) -> DataFrame:
    """Read a table; malformed JSON or CSV lines fail the read instead of turning into NULL rows.

    ``on_empty`` decides what a missing or empty input does: ``error`` raises, ``warn`` logs and returns an empty
    table (a schema is then required), ``ignore`` returns the empty table silently.
    """
    fmt = _FORMATS.get(format.lower())
    if fmt is None:
        raise ValueError(f"unsupported format {format!r}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt in ("json", "csv"):
        reader = reader.option("mode", "FAILFAST")
    if fmt == "csv":
        reader = reader.option("header", True).option("sep", "\t" if format.lower() == "tsv" else ",")
        if schema is None:
            reader = reader.option("inferSchema", True)
    try:
        df = reader.load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        if on_empty == "error" or schema is None:
            raise FileNotFoundError(f"no input at {path}") from exc
        if on_empty == "warn":
            log.warning("no input at %s; continuing with an empty table", path)
        return spark.createDataFrame([], schema)
    if on_empty != "ignore" and df.limit(1).count() == 0:
        if on_empty == "error":
            raise ValueError(f"input at {path} holds no rows")
        log.warning("input at %s holds no rows", path)
    return df


def read_documents(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``(path, content)`` of the UTF-8 files below a folder whose names match ``pattern``; paths are relative to it."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
             .load(folder))
    inside = F.concat(F.lit(folder.rstrip("/").split(":", 1)[-1].rstrip("/")), F.lit("/"))
    start = F.instr("path", inside) + F.length(inside)
    return files.select(F.substr("path", start).alias("path"), F.decode("content", "UTF-8").alias("content"))


def write_table(df: DataFrame, path: str, format: str = "parquet", split_by_status: str | None = None) -> None:
    """Overwrite a table; with ``split_by_status`` the rows land in one folder per value of that column."""
    fmt = _FORMATS[format.lower()]
    writer = df.write.mode("overwrite").format(fmt)
    if split_by_status:
        writer = writer.partitionBy(split_by_status)
    writer.save(path)


def write_partitioned(df: DataFrame, keys: list[str], path: str) -> None:
    """One folder per key combination, with the key values also kept inside the files under ``<key>_key`` names.

    Rows are clustered by the keys first so that each folder is written by few tasks rather than all of them.
    """
    kept = df
    for k in keys:
        kept = kept.withColumn(f"{k}_key", F.col(k))
    kept.repartition(*[F.col(k) for k in keys]).write.mode("overwrite").partitionBy(*keys).parquet(path)
