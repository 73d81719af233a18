"""Aligned tokens against the public tokenizer libraries and a plain merge of their end offsets; texts are made up."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from lakestrata.llm.packing import read_vocabulary
from lakestrata.llm.token_alignment import align_documents, first_at_least, score_links

TEXTS = ["", None, "Hello, world!  two spaces", " lead", "  two leads", "don't\n\n x \t", "é ß 日本 😀　½ ﬁ", "a" * 700, "<|endoftext|> <s> </s>",
         "token alignment " * 2000, "Hello, world!  two spaces", "a     b", "a  b \n c", "end\n ", "a▁b is not a space",
         " ", "\n", "nul\0char", "tab\t word"]


def test_galloping_finds_what_bisection_finds():
    random = np.random.default_rng(3)
    values = np.unique(random.integers(0, 5000, 900))
    wanted = np.sort(random.integers(0, values[-1] + 1, 400))
    want = np.searchsorted(values, wanted)
    assert (first_at_least(values, wanted, np.zeros(400, np.int64)) == want).all()
    assert (first_at_least(values, wanted, np.maximum(want - random.integers(0, 40, 400), 0)) == want).all()


def test_groups_and_links(spark, tokenizers):
    paths = [os.path.join(tokenizers, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    spelled = {i: b for b, i in read_vocabulary(paths[0]).items()}
    want, count, links = [], Counter(), []
    for i, text in enumerate(TEXTS):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        tokens = [[spelled[x] for x in a], [bytes([int(second.id_to_piece(x)[3:-1], 16)]) if second.is_byte(x)
                                            else second.id_to_piece(x).replace("▁", " ").encode() for x in b]]
        groups, own = [], []
        if text and b"".join(tokens[0]) == b"".join(tokens[1]) == (" " + text).encode():
            ends = [list(itertools.accumulate(map(len, t))) for t in tokens]
            common = sorted(set(ends[0]) & set(ends[1]))
            for low, high in zip([0, *common], common, strict=False):
                sides = [[x for x, e in zip(ids, e, strict=True) if low < e <= high] for ids, e in zip((a, b), ends, strict=True)]
                groups.append("|".join(",".join(map(str, s)) for s in sides))
                own.append((sides[0][-1], sides[1][-1]))
        else:
            a = b = []
        links.append(own)
        count.update(own)
        want.append([i, len(a), len(b), len(groups), ";".join(groups)])
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    for row, own in zip(want, links, strict=True):
        row += [len(own), sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    got = score_links(align_documents(docs.repartition(3), *paths))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert sorted(map(list, got.collect())) == want
    assert want[14][1] == 0 and want[6][1] > 0
    assert score_links(align_documents(docs.where("doc_id < 0"), *paths)).count() == 0
