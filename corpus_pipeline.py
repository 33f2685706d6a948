"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes (spark, documents, tables folder) and returns the documents that it
keeps, with their columns; the last returns the packed sequences.  ``run`` writes each
stage's result as a table and reads it back, so a failed stage repeats alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kerfline.llm.common import staged
from kerfline.llm.mixing import mixed
from kerfline.llm.packing import pack_documents
from kerfline.llm.personal_data import redacted
from kerfline.llm.simhash import one_per_group
from kerfline.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    return without_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group with nearly equal SimHash fingerprints."""
    return one_per_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or thin out documents so that sources reach their target weights."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages in order, applied to the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
