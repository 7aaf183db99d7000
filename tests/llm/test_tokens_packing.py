"""Token counts and packing against the tokenizers library run on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starcube.llm.packing import pack_documents, plan_slots
from starcube.llm.tokens import count_tokens

ODD = [None, "", " ", "a b", "a  b", "x\x1c y !\x1c z", "<|endoftext|> a <|endoftext|>b", "it's  \n\n we'll\t\tgo",
       "é  a  ", "a\x85 b", "日本語のテキスト と 空白", "🙂" * 50, "a b", "z" * 3000, " " * 2500, "word " * 1500]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("chunk,overlap", [(65_536, 1_024), (64, 8), (100, 200)])
def test_counts_equal_whole_text_encoding(make_docs, whole, chunk, overlap):
    got = {r["doc_id"]: r for r in count_tokens(make_docs(ODD), chunk_chars=chunk, overlap_chars=overlap).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        assert (got[i]["n_bytes"], got[i]["n_tokens"]) == (len((text or "").encode()), len(whole(text))), repr(text)


def test_packing_is_an_exact_round_trip(make_docs, whole):
    docs = make_docs(ODD).repartition(3)
    rows = pack_documents(docs, capacity=512).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(ODD):
        ids, end = [*whole(text), 0], 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (k, end)
            end += r["length"]
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"]:end], "<u4").tobytes())
            assert k == 0 or r["length"] == 512
        assert end == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512


def test_few_more_sequences_than_the_tokens_need():
    rng = random.Random(1)
    lengths: dict[int, int] = {2048: 40}
    for _ in range(20_000):
        n = min(2048, int(rng.lognormvariate(6, 1)) + 1)
        lengths[n] = lengths.get(n, 0) + 1
    slots, sequences = plan_slots(lengths, 2048)
    assert sequences <= 1.01 * sum(n * k for n, k in lengths.items()) / 2048 + 1
    assert plan_slots({}, 2048)[1] == 0
    assert plan_slots({1: 5000}, 2048)[1] == 3


def test_empty_table(make_docs):
    empty = make_docs([])
    assert pack_documents(empty).count() == 0
    assert count_tokens(empty).count() == 0


def test_other_columns_do_not_matter(make_docs):
    docs = make_docs(["a b c", "d"]).withColumn("length", F.lit("x")).withColumn("part", F.lit(None).cast("int"))
    assert pack_documents(docs).count() == 2
    assert count_tokens(docs.withColumn("n_bytes", F.lit("x"))).count() == 2


def test_a_million_blanks(make_docs, whole):
    text = " " * 1_000_001 + "a"
    rows = pack_documents(make_docs([text, "b"])).where("doc_id = 0").orderBy("piece").collect()
    ids = np.array([*whole(text), 0], "<u4")
    assert sum(r["length"] for r in rows) == len(ids)
    assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in rows)
