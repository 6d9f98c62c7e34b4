"""Byte-level BPE and piece counts against the tokenizer libraries, on texts made up to be awkward."""

import os
import random

import numpy as np
import sentencepiece
import tiktoken

from molspark.llm import byte_bpe, token_count
from molspark.llm.queries import tokenizer_file

PARTS = ["ab", "é", "th", "  ", "\n", "'s", "  x", "中文", "😀", " the", "er", "<s>", "▁", "\t", "\x00", "\x1c", "　", ".", "42", "a" * 70]


def made_up(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 25))) for _ in range(n)]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_encoding_is_that_of_the_library():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    pairs = byte_bpe.BytePairs(ranks)
    library = tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [*made_up(1500, 1), "", "ab" * 20_000, "word, other words. " * 80_000]
    assert [unpacked(ids) for ids in pairs.encode(texts)] == [library.encode_ordinary(text) for text in texts]


def test_long_and_short_pieces_merge_alike():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        pairs = byte_bpe.BytePairs(byte_bpe.read_ranks(file.read()))
    for text in filter(None, made_up(200, 2)):
        raw = text.encode()[:60]
        assert pairs.merge_long(raw) == unpacked(next(pairs.merge_short([raw], 64)))


def test_round_trip_keeps_rows_and_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Zwei Wörter\n", None), (3, "Zwei Wörter\n", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    out = byte_bpe.decode_ids(byte_bpe.encode_texts(df, ranks), ranks).collect()
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in out) == [(1, ""), (2, ""), (3, "Zwei Wörter\n"), (3, "Zwei Wörter\n")]
    assert byte_bpe.encode_texts(df.limit(0), ranks).count() == 0


def test_counts_are_those_of_the_library(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*made_up(3000, 3), "", None, "a" * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = {row.doc_id: row.n_tokens for row in token_count.count_tokens(df, path).collect()}
    assert [counted[i] for i in range(len(texts))] == [len(library.encode(text or "", num_threads=1)) for text in texts]


def test_forgetting_changes_nothing(monkeypatch):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = made_up(300, 4)
    expected = token_count._transducer(model).counts(texts).tolist()
    monkeypatch.setattr(token_count, "STATES", 10)
    monkeypatch.setattr(token_count, "REMEMBERED", 10)
    monkeypatch.setattr(token_count, "BATCH", 50)
    token_count._transducer.cache_clear()
    assert token_count._transducer(model).counts(texts).tolist() == expected
    token_count._transducer.cache_clear()


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("a", "/b") == "/b/a"
    assert tokenizer_file("a").startswith(os.environ["TOKENIZER_DIR"])
