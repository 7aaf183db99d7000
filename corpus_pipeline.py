"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data folder) and returns what it keeps; all but
the last return the columns of ``docs``.  ``run`` writes every stage's result
as Parquet under the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.lines import without_repeated_lines
from starcube.llm.mixing import mixed_documents
from starcube.llm.neardup import without_near_duplicates
from starcube.llm.packing import pack_documents
from starcube.llm.queries import TOXIC_FROM
from starcube.llm.tables import stored
from starcube.llm.toxicity import score_toxicity
from starcube.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that do not count as toxic."""
    scored = score_toxicity(docs.select(F.struct("*").alias("_doc"), "doc_id", "text"),
                            read_table(spark, folder, "labels"), ["_doc"])
    return scored.where(F.col("toxicity") < TOXIC_FROM).select("_doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without line runs that an earlier one already has."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, each as often as the source mix takes it."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
