"""Token ids and token counts of whole texts under a byte-level BPE vocabulary.

The vocabulary is a ``tokenizers`` file (NAME.json) with the same tokens as
ranks beside it (NAME.tiktoken).  Both libraries give the same ids; tiktoken
gives them about five times as fast, tokenizers also gives offsets.

Huge documents are cut into overlapping chunks that run as separate rows.
Each chunk is encoded with offsets, and neighbouring chunks are spliced at a
token boundary that both of them hold and that no context can move: the
vocabulary's split pattern never continues from a non-space character over a
following ASCII space character.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.tables import stored

# How a byte-level tokenizer file with its own pattern switched on splits texts, as published with the method.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_STABLE = re.compile(r"(?<=\S)(?=[ \t-\r])")


class Vocabulary(NamedTuple):
    """The contents of a vocabulary's two files."""

    tokenizer: str
    ranks: bytes


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k") -> Vocabulary:
    """Read a vocabulary from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    stem = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(f"{stem}.json", encoding="utf-8") as tokenizer, open(f"{stem}.tiktoken", "rb") as ranks:
        return Vocabulary(tokenizer.read(), ranks.read())


class TextEncoder:
    """Encodes texts without added tokens, truncation or padding.

    Special strings inside a text become their special token.
    """

    def __init__(self, vocabulary: Vocabulary):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
        special = {t["content"]: t["id"] for t in json.loads(vocabulary.tokenizer)["added_tokens"]}
        parts = json.loads(vocabulary.tokenizer)
        splitter = parts["pre_tokenizer"] or {}
        # Any other way of splitting is left to the library that the file is for.
        standard = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                    and not splitter.get("add_prefix_space") and not parts["normalizer"])
        self.fast = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                      special_tokens=special) if standard else None

    def ids(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers."""
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
            except ValueError:  # a run of white space too long for its pattern search
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def count_between(self, text: str, chunk: int, is_first: bool, is_last: bool,
                      reaches_end: bool) -> int | None:
        """Tokens of a chunk from its own splice point to that of the next chunk.

        ``text`` holds ``chunk`` characters and the overlap behind them.  The
        splice points are the first stable boundaries after 0 and after
        ``chunk``.  Where the text ends before one comes, the earlier chunk
        counts up to the end.  None: the overlap holds no common boundary.
        """
        def boundary(after: int) -> int | None:
            found = _STABLE.search(text, after + 1)
            return found.start() if found else len(text) if reaches_end else None

        first = 0 if is_first else boundary(0)
        last = len(text) if is_last else boundary(chunk)
        if first is None or last is None:
            return None
        starts = [a for a, _ in self.tokenizer.encode(text, add_special_tokens=False).offsets]
        if any(p not in (0, len(text)) and p not in starts for p in (first, last)):
            return None
        return sum(first <= a < last for a in starts)


@lru_cache(maxsize=1)
def encoder(vocabulary: Vocabulary) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    return TextEncoder(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary | None = None, chunk_chars: int = 65_536,
                 overlap_chars: int = 1_024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole ``text``.

    A null text counts as an empty one (0 bytes, 0 tokens).  Rows that repeat
    a ``doc_id`` are counted one by one.  Texts over ``chunk_chars``
    characters run in overlapping chunks; where two chunks share no stable
    boundary, the text is chunked again with an overlap eight times as wide,
    until the overlap spans the text.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary or read_vocabulary())
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))

    def count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(shared.value).ids
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["n_bytes"], pa.array([len(ids(t.as_py())) for t in b["text"]], pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    key_type = docs.schema["doc_id"].dataType.simpleString()
    size = F.octet_length("text").cast("long").alias("n_bytes")
    short = (rows.where(F.length("text") <= chunk_chars).select("doc_id", size, "text")
             .mapInArrow(count_short, f"doc_id {key_type}, n_bytes long, n_tokens long"))
    long = _count_long(rows.where(F.length("text") > chunk_chars), shared, chunk_chars, overlap_chars)
    return short.unionByName(long)


def _count_long(rows: DataFrame, shared, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Counts of the texts over ``chunk_chars`` characters, chunk by chunk."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between = encoder(shared.value).count_between
        for b in batches:
            n = [between(r["chunk"], chunk_chars, r["is_first"], r["is_last"], r["reaches_end"])
                 for r in b.to_pylist()]
            yield pa.RecordBatch.from_arrays([b["text_id"], pa.array(n, pa.int64())], names=["text_id", "n"])

    # Equal texts have equal counts, so a digest stands for the text.
    left = stored(rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                              F.sha2("text", 256).alias("text_id"), "text"), "long-texts")
    keys, texts = left.drop("text"), left.select("text_id", "text").dropDuplicates(["text_id"])
    overlap, counted = overlap_chars, []
    while True:
        last = F.floor((F.length("text") - 1) / chunk_chars).cast("int")
        chunks = (texts.select("text_id", "text", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
                  .select("text_id", F.expr(f"substring(text, i * {chunk_chars} + 1, {chunk_chars + overlap})").alias("chunk"),
                          (F.col("i") == 0).alias("is_first"), (F.col("i") == F.col("last")).alias("is_last"),
                          (F.col("i") * chunk_chars + chunk_chars + overlap >= F.length("text")).alias("reaches_end")))
        found = stored(chunks.mapInArrow(count_chunks, "text_id string, n long").groupBy("text_id").agg(
            F.sum("n").alias("n_tokens"), F.bool_or(F.isnull("n")).alias("failed")), "long-counts")
        counted.append(found.where(~F.col("failed")).drop("failed"))
        failed = found.where("failed").select("text_id")
        if failed.isEmpty():
            return keys.join(reduce(DataFrame.unionByName, counted), "text_id").select("doc_id", "n_bytes", "n_tokens")
        texts = texts.join(failed, "text_id", "left_semi")
        overlap *= 8
