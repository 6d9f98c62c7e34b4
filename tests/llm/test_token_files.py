"""Token files against the tokenizer library, and alignments against plain Python, on texts made up to be awkward."""

import hashlib
import random
from collections import Counter
from functools import reduce

import numpy as np
from tokenizers import Tokenizer

from molspark.llm import token_alignment, token_files
from molspark.llm.queries import tokenizer_file

PARTS = ["ab", "é", "th", "  ", "\n", "'s", "  x", "中文", "😀", " the", "er.", "<s>", "▁", "\t", "\x00", "\x1c", "　", ".,", "42", "İs", "ΑΣ ", "Ü", "ſ", "e\u0301", " ", "a" * 70, "<|endoftext|>"]
PAIR = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def made_up(n, seed, parts=PARTS):
    pick = random.Random(seed)
    return ["".join(pick.choice(parts) for _ in range(pick.randint(0, 40))) for _ in range(n)]


def test_files_hold_what_the_library_gives(spark, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    rows = [(i * 7 % 501 - 3, text, "x") for i, text in enumerate([*made_up(498, 1), None, "", "word " * 300_000])] + [(900, "twice", "x")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    token_files.write_tokens(df, path, f"{scratch}/ids", end_id=2)
    found = token_files.read_tokens(spark, f"{scratch}/ids").orderBy("start").collect()
    library = Tokenizer.from_file(path)
    start = 0
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda row: row[0]), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids)) and np.frombuffer(row.token_ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_tokens(df.limit(0), path, f"{scratch}/none", end_id=2)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_segments_keep_any_ids():
    pick = np.random.default_rng(1)
    texts = [pick.integers(0, high, size, dtype=np.uint64).astype("<u4").tobytes() for size, high in ((0, 2), (1, 2), (500, 1), (127, 2**32), (3000, 50)) for _ in range(3)]
    texts.append(np.where(np.arange(1000) % 50, 7, 2**32 - 1).astype("<u4").tobytes())
    (segment,) = token_files.read_segments(token_files.write_segment(3, 11, [*range(len(texts))], texts) + b"\n")
    assert segment[:2] == (3, 11) and segment[3].tolist() == [len(x) // 4 for x in texts] and segment[4].astype("<u4").tobytes() == b"".join(texts)


def tokens():
    with open(tokenizer_file(PAIR[0]), encoding="utf-8") as first, open(tokenizer_file(PAIR[1]), "rb") as second:
        return token_alignment.Tokens(first.read(), second.read())


def places(ids, spelled):
    ends = np.cumsum([0, *(len(spelled[i]) for i in ids)]).tolist()
    return [*zip(ends, ends[1:], ids)]


def aligned(rows):
    """The same result, by comparing the places of all tokens."""
    both, links, found = tokens(), {}, []
    pieces = both.second
    for doc_id, text in rows:
        a, b = (both.first.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        spelled = [b"".join(own[i] for i in ids) for ids, own in ((a, both.first_bytes), (b, both.second_bytes))]
        if any(x != f" {text}".encode() for x in spelled):
            a, b = [], []
        a, b = places(a, both.first_bytes), places(b, both.second_bytes)
        links[doc_id] = [(x, y) for start, end, x in a for first, last, y in b if first < end and start < last]
        cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        groups = ["|".join(",".join(str(i) for _, end, i in side if start < end <= cut) for side in (a, b)) for start, cut in zip([0, *cuts], cuts)]
        found.append((doc_id, len(a), len(b), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    uses = Counter(link for own in links.values() for link in own)
    best = Counter()
    for (_, second), count in uses.items():
        best[second] = max(best[second], count)
    return [(i, *counts, len(links[i]), sum(uses[x] == best[x[1]] for x in links[i]), sum(uses[x] for x in links[i]), digest) for i, *counts, digest in found]


def test_alignment_agrees_with_comparing_places(spark):
    texts = [*made_up(60, 2), *made_up(100, 3, [part for part in PARTS if part != "▁"]), None, "", " "]
    rows = [*enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = token_alignment.align_tokens(df, *map(tokenizer_file, PAIR)).collect()
    assert sorted(map(tuple, found)) == aligned(rows)
    assert token_alignment.align_tokens(df.limit(0), *map(tokenizer_file, PAIR)).count() == 0


def test_long_texts_are_joined_over_tasks(spark):
    text = "ein Wort, the other words 中文 " * 45_000  # more ranges than are joined at once
    df = spark.createDataFrame([(1, text), (1, text), (2, "the")], "doc_id long, text string")
    found = token_alignment.align_tokens(df, *map(tokenizer_file, PAIR)).where("doc_id = 1").collect()
    both = tokens()
    assert len(found) == 2 and found[0] == found[1]
    assert (found[0].n_a, found[0].n_b) == (len(both.first.encode(f" {text}", add_special_tokens=False).ids), len(both.second.encode(text)))
    assert found[0].n_links == found[0].n_a + found[0].n_b - found[0].n_groups


def test_fragments_join_to_the_same_wherever_a_text_is_cut(monkeypatch):
    both = tokens()
    for a, b in both.of_texts(made_up(100, 4)):
        (whole,) = token_alignment.ranges(a, b, both.lengths)
        monkeypatch.setattr(token_alignment, "RANGE", 7)
        parts = [*token_alignment.ranges(a, b, both.lengths)]
        monkeypatch.undo()
        right = reduce(lambda right, left: token_alignment.joined(left, right, both.lengths), parts[::-1])
        for joined in (reduce(lambda left, right: token_alignment.joined(left, right, both.lengths), parts), right):
            assert token_alignment._summed_up(joined) == token_alignment._summed_up(whole)
