"""The operators applied to the tables of a data folder, with production settings.

Each function takes (spark, data folder), reads ``<folder>/<table>.parquet``
whole and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.contamination import benchmark_matches
from starcube.llm.fingerprints import fingerprint_edits
from starcube.llm.lines import without_repeated_lines
from starcube.llm.manifest import audit, row_digest
from starcube.llm.mixing import mix_sources
from starcube.llm.neardup import near_duplicates
from starcube.llm.packing import pack_documents
from starcube.llm.passages import without_repeated_passages
from starcube.llm.ranking import rank_documents
from starcube.llm.tokens import count_tokens
from starcube.llm.toxicity import held_out, score_toxicity
from starcube.llm.urls import RULES, judge_pages
from starcube.llm.vectors import near_duplicate_vectors
from starcube.sources.tables import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with fixed source shares takes."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1,024 tokens."""
    return count_tokens(read_table(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > 1024)


# What may be crawled: (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that says so."""
    return judge_pages(read_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, RULES))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited version of it, with their likeness."""
    return fingerprint_edits(read_table(spark, folder, "documents"))


# Documents that score this high count as toxic.
TOXIC_FROM = 0.3


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and whether its label was held out from learning."""
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings of one label."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without line runs that an earlier document already has."""
    return without_repeated_lines(read_table(spark, folder, "documents"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document keeps without passages of 50 words that an earlier one has."""
    return without_repeated_passages(read_table(spark, folder, "documents"), with_text=False)


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' Merkle tree, audited after the lengths of about one document in seven were changed."""
    docs = read_table(spark, folder, "documents")

    def digest(n_chars):
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"),
                         F.when(changed, digest(F.col("n_chars") + 1)).alias("changed"))
    audited = audit(leaves.select("doc_id", "lang", "leaf", F.coalesce("changed", "leaf").alias("received")))
    return audited.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of ten words of benchmark items, and of which items."""
    found = benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
