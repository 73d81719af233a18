"""BPE and packing against the public tokenizer libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from lakestrata.llm.byte_pairs import SPLIT, encode_documents, read_ranks
from lakestrata.llm.packing import pack_documents, plan_packing

TEXTS = ["", None, "Hello, world!  two spaces", " lead", "don't\n\n x \t", "é ß 日本 😀　½", "a" * 700, "<|endoftext|>", "word " * 3000,
         "Hello, world!  two spaces", "a \u00a0 \u00a0 b", "a\u00a0 b \n c", "end\n "]


def test_encoding_matches_the_library_and_decodes_to_the_text(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    encoding = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    for r in encode_documents(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), path).collect():
        ids = encoding.encode_ordinary(TEXTS[r.doc_id] or "")
        assert (r.n_tokens, r.ids, bytes(r.decoded)) == (len(ids), " ".join(map(str, ids)), (TEXTS[r.doc_id] or "").encode())


def test_pieces_fill_sequences_without_gaps(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = pack_documents(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3), path).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == list(np.cumsum([0] + [r.length for r in own])[:-1])
        assert sum(r.length for r in own) == len(ids) and all(r.length == 2048 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_plan_places_every_piece_and_wastes_little():
    random = np.random.default_rng(1)
    lengths, counts = np.unique(random.integers(1, 2049, 50_000), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    runs = plan_packing(histogram, 2048)
    placed = {}
    for r in runs:
        placed[r.length] = placed.get(r.length, 0) + r.count
    assert placed == histogram
    sequences = max(r.sequence + -(-r.count // r.each) for r in runs)
    assert sequences <= 1.01 * sum(n * c for n, c in histogram.items()) / 2048
