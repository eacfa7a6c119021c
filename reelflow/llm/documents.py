"""The documents table and the choice of its text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCUMENTS = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("source", StringType()),
        StructField("n_chars", LongType()),
    ]
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A landed table of the corpus, with the schema of its files."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def id_remainder(divisor: int, column: str = "doc_id") -> Column:
    """CRC-32 of the id's decimal text modulo ``divisor``: a split of the
    documents that stays the same in every run."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
