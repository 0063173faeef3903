"""Encoding, decoding and alignment against the tokenizer libraries, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tunestar.llm import alignment, bpe, queries

BYTES, PIECES = queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "  ", "a", "a  b", "a \n b", "\n\n a", "a ", "a  ", "it's we'll 'S", "aaaaaaa aaaa", "▁a b", "héé 😀‍ x　y", "\x1c a \x85b",
             "<|endoftext|>", "x <|endoftext|>  <|endoftext|>y<|endoftext", "<s> a</s>", "日本語のテキスト 日本", "a࢏՘b 1", "a" * 3000, " " * 3001, "\t\t  \tx"]


def random_texts(count, seed=7):
    rng = random.Random(seed)
    parts = [*"  \n\taAzé's'09!-.ß日　\x1d😀࢏", "<|endoftext|>", "'ll", " the", " and", "hello "]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(count)]


def library():
    return tokenizers.Tokenizer.from_file(BYTES)


def test_ids_equal_the_library():
    texts, model, plain = [t or "" for t in ODD_TEXTS] + random_texts(3000), bpe.BytePairs(BYTES), library()
    ordinary = library()
    ordinary.encode_special_tokens = True
    for special, known in ((True, plain), (False, ordinary)):
        ids, sizes = model.encode(texts, special=special)
        runs = np.split(ids, np.cumsum(sizes)[:-1])
        for text, run in zip(texts, runs):
            assert run.tolist() == known.encode(text, add_special_tokens=False).ids
            assert model.decode(run) == plain.decode(run.tolist(), skip_special_tokens=False)


def test_every_character_is_split_like_the_library():
    """Letters, numbers, signs and white space of all scripts, between other characters."""
    model, known = bpe.BytePairs(BYTES), library().pre_tokenizer
    for first in range(0, 0x20000, 97):
        text = "".join(f"a{chr(c)}1{chr(c)}" for c in range(first, first + 97) if not 0xD800 <= c < 0xE000)
        assert model._words(text) == [text[a:b] for _, (a, b) in known.pre_tokenize_str(text)]


def test_encode_and_decode_columns(spark):
    rows = [(k, t, b"old") for k, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    tokens = bpe.encode_texts(docs, BYTES)
    assert tokens.columns == ["doc_id", "text", "ids"]
    back = {r["doc_id"]: r for r in bpe.decode_ids(tokens.withColumnRenamed("text", "original"), BYTES).collect()}
    for k, text, _ in rows:
        ids = library().encode(text or "", add_special_tokens=False).ids
        assert bytes(back[k]["ids"]) == np.array(ids, "<u4").tobytes()
        assert back[k]["text"] == (text or "") and back[k]["original"] == text
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), BYTES), BYTES).count() == 0


def brute_alignment(text):
    known, other = library(), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    known.encode_special_tokens = True
    a, b, letters = known.encode(" " + text, add_special_tokens=False).ids, other.encode(text), bpe.byte_letters()
    parts_a = [bytes(letters[c] for c in known.id_to_token(i)) for i in a]
    parts_b = [bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
        return [], [], [], []
    ends_a, ends_b = np.cumsum([len(p) for p in parts_a]), np.cumsum([len(p) for p in parts_b])
    found = [(x, y) for x, p, e in zip(a, parts_a, ends_a) for y, q, f in zip(b, parts_b, ends_b) if max(e - len(p), f - len(q)) < min(e, f)]
    groups, start = [], 0
    for cut in sorted({*ends_a.tolist()} & {*ends_b.tolist()}):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= cut) for ids, ends in ((a, ends_a), (b, ends_b))))
        start = cut
    return a, b, groups, found


@pytest.mark.parametrize("frequent", [1 << 19, 4, 0])
def test_alignment_equals_all_pairs(spark, monkeypatch, frequent):
    """With few or no pairs counted as frequent, the others take the shuffled way."""
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 1000] + random_texts(60) + ["hello and the end"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in alignment.link_agreement(alignment.align_texts(docs, BYTES, PIECES)).collect()}
    want = [brute_alignment(text or "") for text in texts]
    totals = Counter(pair for *_, found in want for pair in found)
    best = Counter()
    for (_, y), n in totals.items():
        best[y] = max(best[y], n)
    assert len(got) == len(texts)
    for k, (a, b, groups, found) in enumerate(want):
        row = got[k]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (len(a), len(b), len(groups), len(found))
        assert row["groups"] == ";".join(groups)
        assert row["count_sum"] == sum(totals[p] for p in found)
        assert row["n_best"] == sum(totals[p] == best[p[1]] for p in found)


@pytest.mark.parametrize("work", [1, 2, 3, 64])
def test_links_do_not_depend_on_the_pieces(work):
    rng = np.random.default_rng(work)
    for _ in range(200):
        last = int(rng.integers(1, 200))
        a, b = (np.union1d(rng.choice(last, int(rng.integers(0, last))), [last - 1]) + 1 for _ in range(2))
        left, right, closing = alignment.links(a, b, work)
        ends = np.union1d(a, b)
        assert left.tolist() == np.searchsorted(a, ends).tolist() and right.tolist() == np.searchsorted(b, ends).tolist()
        assert ends[closing].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_agreement(alignment.align_texts(docs, BYTES, PIECES)).count() == 0


def test_token_queries_on_the_odd_tables(spark, odd):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    known, digest = library(), lambda data: hashlib.sha256(data).hexdigest()
    found = {r["doc_id"]: r for r in queries.token_round_trip(spark, odd).collect()}
    aligned = {r["doc_id"]: r for r in queries.tokenizer_alignment(spark, odd).collect()}
    assert found.keys() == aligned.keys() == texts.keys()
    for k, text in texts.items():
        ids = known.encode(text, add_special_tokens=False).ids
        assert tuple(found[k]) == (k, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(text.encode()))
        if len(text) < 300:
            a, _, groups, _ = brute_alignment(text)
            assert aligned[k]["groups_sha256"] == (digest(";".join(groups).encode()) if a else "")
