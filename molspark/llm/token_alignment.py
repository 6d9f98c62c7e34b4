"""Aligns the tokens that two tokenizers make of the same texts.

Where tokens of both end at the same byte, a text falls into groups; two tokens are linked if their bytes overlap. A text is
worked through in byte ranges. Each gives a fragment: the tokens up to the first common end, the closed groups, and the tokens
after the last one. Two neighbouring fragments make one: the open end of the left and the open start of the right close to a
group, or stay open. This is associative, so the ranges of a very long document are joined in a tree, over Spark tasks.

The first tokenizer is a byte-level BPE, the second a piece vocabulary with byte fallback that puts a space before the text;
the first one gets that space too. Neither joins a word with the space after it, so words are tokenized one by one.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from molspark.functions.store import stored
from molspark.llm.remembered import Remembered

SPACE = "▁"
#: A space and what follows up to the next one that stands after something else than white space.
CHUNKS = re.compile(rf" (?:[^ ]+|(?<=[\s{SPACE}]) )*").findall
#: Bytes of a range.
RANGE = 1 << 16
#: Fragments that are joined at once.
FAN_IN = 16
#: Above every token id of both tokenizers; a pair is one number.
IDS = 1 << 16


def byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Tokens:
    """Both tokenizers: what they make of chunks, and the bytes of their tokens."""

    def __init__(self, first: str, second: bytes):
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        letters = byte_level()
        size = self.first.get_vocab_size()
        if max(size, self.second.get_piece_size()) > IDS:
            raise ValueError(f"a vocabulary has more than {IDS} tokens")
        special = self.first.get_added_tokens_decoder()
        self.first_bytes = [b"" if i in special else bytes(map(letters.__getitem__, self.first.id_to_token(i))) for i in range(size)]
        self.second_bytes = [self.piece(i) for i in range(self.second.get_piece_size())]
        self.lengths = [np.array([*map(len, tokens)], np.int64) for tokens in (self.first_bytes, self.second_bytes)]
        self.space = self.second.piece_to_id(SPACE)
        self.chunks = Remembered(self.encode)

    def piece(self, id: int) -> bytes:
        piece = self.second.id_to_piece(id)
        return bytes([int(piece[1:-1], 16)]) if self.second.is_byte(id) else piece.replace(SPACE, " ").encode()

    def encode(self, chunks: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Packed ids of both for each chunk; None where they don't spell it."""
        left = self.first.encode_batch_fast(chunks, add_special_tokens=False)
        right = self.second.encode([chunk[1:] for chunk in chunks], num_threads=1)
        made = []
        for chunk, a, b in zip(chunks, left, right, strict=True):
            a, b, raw = a.ids, b or [self.space], chunk.encode()
            same = b"".join(map(self.first_bytes.__getitem__, a)) == raw == b"".join(map(self.second_bytes.__getitem__, b))
            made.append((array("I", a).tobytes(), array("I", b).tobytes()) if same else None)
        return made

    def of_texts(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both lists of ids for each text; empty ones where the text is, or where a tokenizer changes it."""
        chunks = [CHUNKS(" " + text) if text else [] for text in texts]
        known = self.chunks.learn(chunks)
        for own in chunks:
            made = [*map(known.__getitem__, own)]
            sides = ((), ()) if None in made or not made else zip(*made, strict=True)
            yield tuple(np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in sides)


@dataclass
class Fragment:
    """What is known of a range. `head` and `tail` are the ids of both tokenizers at its open ends.

    Without a common end (`cut`), all is in `head`. `text` spells the closed groups, each with a semicolon behind it.
    """

    cut: bool
    head_a: np.ndarray
    head_b: np.ndarray
    groups: int
    text: bytes
    pairs: np.ndarray
    tail_a: np.ndarray
    tail_b: np.ndarray


SPELLED = [f"{id}{mark}".encode() for mark in ",|;" for id in range(IDS)]
NONE = np.zeros(0, np.int64)


def closed_groups(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[int, bytes, np.ndarray]:
    """Number, spelling and links of the groups of tokens that begin and end together. Links are numbers: first id * IDS + second."""
    if not len(a):
        return 0, b"", NONE
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    last_a, last_b = ends_b[over_a] == ends_a, ends_a[over_b] == ends_b
    # Every stretch between two neighbouring ends belongs to one token of each side, and every link has one such stretch.
    pairs = np.concatenate([a * IDS + b[over_a], (a[over_b] * IDS + b)[~last_b]])
    stop_a, stop_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.concatenate([[0], stop_b])[group_a]] = a + IDS * last_a
    order[np.arange(len(b)) + stop_a[group_b]] = b + 2 * IDS * last_b
    return len(stop_a), b"".join(map(SPELLED.__getitem__, order.tolist())), pairs


def fragment(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, opens: bool) -> Fragment:
    """The fragment of the tokens that end in a range. `opens`: a text begins there, so its first group is closed on the left."""
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    if not len(common) and not opens:
        return Fragment(False, a, b, 0, b"", NONE, NONE, NONE)
    head_a, head_b = (0, 0) if opens else (np.searchsorted(ends, common[0]) + 1 for ends in (ends_a, ends_b))
    tail_a, tail_b = (np.searchsorted(ends, common[-1]) + 1 for ends in (ends_a, ends_b)) if len(common) else (0, 0)
    closed = closed_groups(a[head_a:tail_a], b[head_b:tail_b], ends_a[head_a:tail_a], ends_b[head_b:tail_b])
    return Fragment(True, a[:head_a], b[:head_b], *closed, a[tail_a:], b[tail_b:])


def joined(left: Fragment, right: Fragment, lengths: list[np.ndarray]) -> Fragment:
    """The fragment of two neighbouring ranges."""
    open_a, open_b = (np.concatenate(x) for x in ((left.tail_a, right.head_a), (left.tail_b, right.head_b)))
    if not left.cut:
        return Fragment(right.cut, np.concatenate([left.head_a, right.head_a]), np.concatenate([left.head_b, right.head_b]), right.groups, right.text, right.pairs, right.tail_a, right.tail_b)
    if not right.cut:
        return Fragment(True, left.head_a, left.head_b, left.groups, left.text, left.pairs, open_a, open_b)
    groups, text, pairs = closed_groups(open_a, open_b, lengths[0][open_a].cumsum(), lengths[1][open_b].cumsum())
    return Fragment(
        True, left.head_a, left.head_b, left.groups + groups + right.groups, left.text + text + right.text,
        np.concatenate([left.pairs, pairs, right.pairs]), right.tail_a, right.tail_b,
    )


def ranges(a: np.ndarray, b: np.ndarray, lengths: list[np.ndarray]) -> Iterator[Fragment]:
    """A fragment for each range of a text."""
    ends_a, ends_b = lengths[0][a].cumsum(), lengths[1][b].cumsum()
    size = int(ends_a[-1]) if len(a) else 0
    for start in range(0, max(size, 1), RANGE):
        in_a, in_b = (slice(*np.searchsorted(ends, [start, start + RANGE], "right")) for ends in (ends_a, ends_b))
        yield fragment(a[in_a], b[in_b], ends_a[in_a], ends_b[in_b], start == 0)


@functools.lru_cache(maxsize=1)
def _tokens(first: str, second: bytes) -> Tokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
    return Tokens(first, second)


#: `pack` and `place` name a document's row, and `part` the range among its `parts`. A document of one range has its summary only.
PLACE = pa.schema([(name, pa.int64()) for name in ("pack", "place", "doc_id", "part", "parts", "n_a", "n_b")])
OPEN = pa.schema([("cut", pa.bool_()), ("head_a", pa.binary()), ("head_b", pa.binary()), ("groups", pa.int64()), ("text", pa.binary()), ("pairs", pa.binary()), ("tail_a", pa.binary()), ("tail_b", pa.binary())])
#: The distinct links of a document and how often it has each, and the digest of its groups.
SUMMARY = pa.schema([("n_groups", pa.int64()), ("groups_sha256", pa.string()), ("links", pa.binary()), ("counts", pa.binary())])
FRAGMENT = pa.schema([*PLACE, *OPEN, *SUMMARY])
DOCUMENT = ["pack", "doc_id", "n_a", "n_b", *SUMMARY.names]
SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {'long' if field.type == pa.int64() else 'boolean' if field.type == pa.bool_() else field.type}" for field in schema)


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, schema, strict=True)], schema=schema)


def _packed(made: Fragment) -> list:
    return [x.astype("<u4").tobytes() if isinstance(x, np.ndarray) else x for x in (getattr(made, name) for name in OPEN.names)]


def _unpacked(row: dict) -> Fragment:
    return Fragment(**{name: row[name] if name in ("cut", "groups", "text") else np.frombuffer(row[name], "<u4").astype(np.int64) for name in OPEN.names})


def _summed_up(made: Fragment) -> list:
    links, counts = np.unique(made.pairs, return_counts=True)
    return [made.groups, hashlib.sha256(made.text[:-1]).hexdigest() if made.groups else "", links.astype("<u4").tobytes(), counts.astype("<u4").tobytes()]


def _fragments(texts: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """A row for each range of each document (doc_id, text)."""
    with open(first_path, encoding="utf-8") as first, open(second_path, "rb") as second:
        files = texts.sparkSession.sparkContext.broadcast((first.read(), second.read()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(*files.value)
        for pack, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                rows = []
                for place, (doc_id, (a, b)) in enumerate(zip(part.column(0).to_pylist(), tokens.of_texts(part.column(1).to_pylist()), strict=True), start):
                    made = [*ranges(a, b, tokens.lengths)]
                    for i, own in enumerate(made):
                        known = [*[None] * len(OPEN), *_summed_up(own)] if len(made) == 1 else [*_packed(own), *[None] * len(SUMMARY)]
                        rows.append([pack, place, doc_id, i, len(made), len(a), len(b), *known])
                yield _batch(rows, FRAGMENT)

    return texts.mapInArrow(cut, _ddl(FRAGMENT))


def _composed(parts: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """The documents of more than one range, joined in a tree whose levels are Spark stages."""
    with open(first_path, encoding="utf-8") as first, open(second_path, "rb") as second:
        files = parts.sparkSession.sparkContext.broadcast((first.read(), second.read()))

    def join(table: pa.Table) -> pa.Table:
        lengths = _tokens(*files.value).lengths
        rows = table.sort_by("part").to_pylist()
        made = functools.reduce(lambda left, right: joined(left, right, lengths), map(_unpacked, rows))
        count = -(-rows[0]["parts"] // FAN_IN)
        own = rows[0] | {"part": rows[0]["part"] // FAN_IN, "parts": count}
        known = [*[None] * len(OPEN), *_summed_up(made)] if count == 1 else [*_packed(made), *[None] * len(SUMMARY)]
        return pa.Table.from_batches([_batch([[*map(own.get, PLACE.names), *known]], FRAGMENT)])

    done = parts.where("parts = 1")
    most = parts.agg(F.max("parts")).first()[0] or 1
    while most > 1:
        parts = parts.where("parts > 1").groupBy("pack", "place", F.floor(F.col("part") / FAN_IN)).applyInArrow(join, _ddl(FRAGMENT))
        done = done.unionByName(parts.where("parts = 1"))
        most = -(-most // FAN_IN)
    return done


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pack, link, uses): how often the documents of a pack have each link."""
    for batch in batches:
        packs = batch.column(0).to_numpy()
        for pack in np.unique(packs):
            own = batch.filter(pa.array(packs == pack))
            links, counts = (np.frombuffer(b"".join(own.column(i).to_pylist()), "<u4") for i in (1, 2))
            found, at = np.unique(links, return_inverse=True)
            columns = [np.full(len(found), pack), found.astype(np.int64), np.bincount(at, counts, len(found)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["pack", "link", "uses"])


def _score(documents: pa.Table, links: pa.Table) -> pa.Table:
    """Looks up the links of a pack's documents."""
    known = links.select(["link", "total", "best"]).sort_by("link")
    link, total, best = (known.column(i).to_numpy() for i in range(3))
    own = [np.frombuffer(b"".join(documents[name].to_pylist()), "<u4").astype(np.int64) for name in ("links", "counts")]
    at = np.searchsorted(link, own[0])
    ends = np.cumsum([0, *(len(x) // 4 for x in documents["links"].to_pylist())])
    sums = [np.diff(np.concatenate([[0], np.cumsum(own[1] * value)])[ends]) for value in (1, best[at], total[at])]
    columns = [*(documents[name] for name in ("doc_id", "n_a", "n_b", "n_groups")), *map(pa.array, sums), documents["groups_sha256"]]
    return pa.table(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokens(texts: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """How well the tokens of two tokenizers match, for each row (doc_id, text).

    `n_a` and `n_b` tokens fall into `n_groups`, with `n_links` links. `count_sum` adds up how often the whole corpus has each
    of these links; `n_best` counts those that are the most frequent of their second token, ties included. `groups_sha256` is
    the digest of the groups written as ids: `a1,a2|b1;a3|b2,b3`.
    A null or empty text, and one that a tokenizer changes so that its tokens don't spell it, has no tokens: zeros, and an
    empty digest. Repeated rows count as often as they stand there; an empty table gives an empty one.
    """
    made = stored(_fragments(texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), first_path, second_path))
    long = stored(_composed(made.where("parts > 1"), first_path, second_path).select(*DOCUMENT))
    documents = made.where("parts = 1").select(*DOCUMENT).unionByName(long)
    uses = documents.select("pack", "links", "counts").mapInArrow(_uses, "pack long, link long, uses long")
    totals = uses.groupBy("link").agg(F.sum("uses").alias("total")).withColumn("second", F.col("link") % IDS)
    most = totals.groupBy("second").agg(F.max("total").alias("most"))
    known = totals.join(most, "second").select("link", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    looked_up = uses.join(known, "link").select("pack", "link", "total", "best")
    return documents.groupBy("pack").cogroup(looked_up.groupBy("pack")).applyInArrow(_score, SCORED)
