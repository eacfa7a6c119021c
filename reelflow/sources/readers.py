"""Readers for landed tables, CSV exports, JSON documents and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelflow.sources import schemas
from reelflow.workspace import is_directory, path_exists


def landed_path(source_dir: str, name: str) -> str:
    """Location of a landed table under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the five landed tables with its declared schema.

    The explicit schema skips footer-based inference across many files and
    lets Parquet prune columns and push filters into the scan.
    """
    return spark.read.schema(schemas.LANDED[name]).parquet(landed_path(source_dir, name))


def stream_landed(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Open a landed table as a stream of new files, with its declared schema.

    A landed table may be one Parquet file or a directory that grows by new
    files; a single file is read through its folder with a name filter,
    since a file stream source watches folders.  The stream reads each file
    once, so rows added to a file later are not seen: land them in new files.
    """
    path = landed_path(source_dir, name)
    reader = spark.readStream.schema(schemas.LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV text with a header line.

    Comma separated, UTF-8, empty fields as NULL.  Quoted fields may hold
    commas, and quotes written twice.  One large file is read by many tasks,
    unless ``multi_line`` allows line breaks inside quoted fields.
    With ``schema`` given no inference pass is made; timestamps may carry an
    offset (``2021-12-12T10:31:04.000+0100``) and are read as instants.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS][XXX][XX][X]")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read JSON documents: a file holding one value or one array of records
    (``multi_line=True``), or one record per line (``multi_line=False``, which
    splits a large file across tasks)."""
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_exported(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a landed table in whichever form it lies under ``source_dir``:
    ``name.parquet``, ``name.csv`` with a header line, ``name.jsonl`` with a
    record per line, or ``name.json`` with one array of records.  Each may be
    a file or a folder of files; with several forms, the first counts."""
    readers = {
        "parquet": lambda path: read_landed(spark, source_dir, name),
        "csv": lambda path: read_csv(spark, path, schemas.LANDED[name]),
        "jsonl": lambda path: read_json(spark, path, schemas.LANDED[name], multi_line=False),
        "json": lambda path: read_json(spark, path, schemas.LANDED[name]),
    }
    for form, read in readers.items():
        path = f"{source_dir.rstrip('/')}/{name}.{form}"
        if path_exists(spark, path):
            return read(path)
    raise FileNotFoundError(f"{source_dir} holds no {name} as {', '.join(readers)}")
