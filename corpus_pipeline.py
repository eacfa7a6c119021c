"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each function takes (spark, docs,
source_dir) and returns a DataFrame; ``run`` writes it as Parquet to the
shared checkpoint folder and reads it again as the next step's documents, so
a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.llm.documents import read_table
from reelflow.llm.mixing import sample_to_targets
from reelflow.llm.near_duplicates import keep_one_of_each_group
from reelflow.llm.packing import pack_documents, tokenizer_definition
from reelflow.llm.pii import mask_personal_data
from reelflow.llm.toxicity import drop_toxic
from reelflow.workspace import new_run_dir


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of all documents, with their token ids, in sequences of 2,048."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("mixing", sample_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
