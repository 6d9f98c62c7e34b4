"""Byte-level BPE: texts to token ids and back, by the ranks of a vocabulary file.

Every match of the split pattern is encoded on its own. A segment tree over the byte positions of a piece holds
the rank of the token that each neighbouring pair would form; its root is the leftmost pair of lowest rank. A merge
changes three leaves (the merged pair and its two live neighbours), so it costs a logarithmic number of updates.
Short pieces are merged side by side, one tree per row of an array; long pieces have a tree of their own.

Token ids are held packed, as little-endian unsigned 32-bit integers in a binary column: `length(ids) / 4` is the
number of tokens. A null or empty text has empty ids. Each document stays in its row, so there is no shuffle.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words with a space before them, numbers, other signs and white space, each apart.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space and what follows up to the next white space. No match of the split pattern reaches from other
#: characters into white space, so these chunks can be encoded, and remembered, one by one.
CHUNKS = re.compile(r"\s*[\S\x1c-\x1f]+|\s+").findall

#: Characters that are split at once; longer texts are cut where a word ends.
SLICE = 1_000_000
#: New chunks after which each worker forgets those that it has not met since as many before.
REMEMBERED = 250_000
#: Bytes up to which pieces are merged side by side.
SHORT = 63

NO = np.int64(2**40)
END, GONE = -1, -2


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file (a line has the token in base64, and its rank) and their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class BytePairs:
    """Encoder for one vocabulary, whose 256 single bytes are all tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks = ranks
        self.pieces = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = {
            (left, right): rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        keys = np.array([*(left << 32 | right for left, right in self.pairs), np.iinfo(np.int64).max])
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.array([*self.pairs.values(), NO])[order]
        self.byte_pairs = self._ranks(self.byte_ids[:, None], self.byte_ids)
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            if len(text) > SLICE:
                yield from self._packed(waiting)
                yield b"".join(ids for part in slices(text) for ids in self._packed([CHUNKS(part)]))
                waiting, size = [], 0
                continue
            waiting.append(CHUNKS(text))
            size += len(text)
            if size > SLICE:
                yield from self._packed(waiting)
                waiting, size = [], 0
        yield from self._packed(waiting)

    def _packed(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.before, self.known = self.known, {}
        new = set().union(*texts).difference(self.known)
        again = new.intersection(self.before)
        self.known.update((chunk, self.before[chunk]) for chunk in again)
        self._learn(new - again)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in texts]

    def _learn(self, chunks: set[str]) -> None:
        # What starts with white space and ends without can be split in one go.
        joined = [chunk for chunk in chunks if chunk[0] in " \n" and not chunk[-1].isspace()]
        pieces = self.pieces("".join(joined))
        for chunk in chunks.difference(joined):
            joined.append(chunk)
            pieces += self.pieces(chunk)
        ids = list(map(self._merge(set(pieces)).__getitem__, pieces))
        ends = np.searchsorted(np.cumsum([*map(len, pieces)]), np.cumsum([*map(len, joined)])) + 1 if joined else np.array([], int)
        start = 0
        for chunk, end in zip(joined, ends.tolist(), strict=True):
            self.known[chunk] = ids[start] if end == start + 1 else b"".join(ids[start:end])
            start = end

    def _merge(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed ids of each piece."""
        raw = [piece.encode() for piece in pieces]
        whole = list(map(self.ranks.get, raw))
        ids = {piece: id.to_bytes(4, "little") for piece, id in zip(pieces, whole, strict=True) if id is not None}
        rest = [x for x, id in zip(zip(pieces, raw, strict=True), whole, strict=True) if id is None]
        widths = np.array([len(x) for _, x in rest])
        width = 4
        while rest and width <= SHORT + 1:
            found = [rest[i] for i in np.flatnonzero((widths < width) & (widths >= (width // 2 if width > 4 else 0)))]
            if found:
                ids.update(zip((piece for piece, _ in found), self.merge_short([x for _, x in found], width), strict=True))
            width *= 2
        ids.update((rest[i][0], np.array(self.merge_long(rest[i][1]), "<u4").tobytes()) for i in np.flatnonzero(widths > SHORT))
        return ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right  # with the end of a piece, this is negative and so no key
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO)

    def merge_short(self, pieces: list[bytes], width: int) -> Iterator[bytes]:
        """Packed ids of pieces of less than `width` bytes, a power of two; each has a row of every array."""
        n = len(pieces)
        size = np.array([len(p) for p in pieces])
        at = np.arange(width)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        token = np.where(at < size[:, None], self.byte_ids[raw], END)
        # The last place of a row is always free: it ends the chain of neighbours both ways.
        after = np.tile(np.minimum(at + 1, width - 1), n)
        before = np.tile((at - 1) % width, n)

        tree = np.full((n, 2 * width), NO)
        first = self.byte_pairs[raw[:, :-1], raw[:, 1:]] * width + at[:-1]
        tree[:, width:-1] = np.where((at[1:] < size[:, None]) & (first < NO), first, NO)
        level = width
        while level > 1:
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
            level //= 2

        token, tree = token.ravel(), tree.ravel()
        row = np.flatnonzero(tree[1 :: 2 * width] < NO) * width
        while row.size:
            root = 2 * row
            merged, place = np.divmod(tree[root + 1], width)
            right = after[row + place]
            behind, ahead = before[row + place], after[row + right]
            token[row + place], token[row + right] = merged, GONE
            after[row + place], before[row + ahead] = ahead, place
            left_rank, right_rank = self._ranks(token[row + behind], merged), self._ranks(merged, token[row + ahead])
            leaves = root + width
            tree[leaves + right] = NO
            tree[leaves + behind] = np.where(left_rank < NO, left_rank * width + behind, NO)
            tree[leaves + place] = np.where(right_rank < NO, right_rank * width + place, NO)
            node = np.concatenate([width + right, width + behind, width + place])
            root = np.concatenate([root, root, root])
            for _ in range(width.bit_length() - 1):
                node >>= 1
                child = root + 2 * node
                tree[root + node] = np.minimum(tree[child], tree[child + 1])
            row = row[tree[2 * row + 1] < NO]

        live = token >= 0
        ids = token[live].astype("<u4").tobytes()
        ends = (4 * live.reshape(n, width).sum(1).cumsum()).tolist()
        return (ids[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True))

    def merge_long(self, piece: bytes) -> list[int]:
        """Ids of one piece of any length."""
        n = len(piece)
        width = 1 << n.bit_length()
        none = (int(NO), 0)
        token = [*self.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), END]
        after, before = list(range(1, n + 2)), list(range(-1, n))
        tree = [none] * (2 * width)

        def look(place: int) -> None:
            rank = self.pairs.get((token[place], token[after[place]])) if place >= 0 else None
            if place >= 0:
                tree[width + place] = none if rank is None else (rank, place)

        for place in range(n):
            look(place)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] is not none and tree[1] != none:
            merged, place = tree[1]
            right = after[place]
            ahead = after[right]
            token[place], token[right] = merged, GONE
            after[place], before[ahead] = ahead, place
            tree[width + right] = none
            look(place)
            look(before[place])
            for leaf in (right, place, before[place]):
                node = (width + leaf) >> 1 if leaf >= 0 else 0
                while node:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
                    node >>= 1
        return [t for t in token if t >= 0]


class Bytes:
    """The bytes that packed ids stand for, gathered from one array of all tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.all = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([*map(len, tokens)], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: bytes) -> bytes:
        values = np.frombuffer(ids, "<u4")
        return b"".join(self._part(values[i : i + SLICE // 4]) for i in range(0, len(values), SLICE // 4))

    def _part(self, values: np.ndarray) -> bytes:
        lengths = self.lengths[values]
        ends = np.cumsum(lengths)
        return self.all[np.arange(ends[-1]) + np.repeat(self.starts[values] - ends + lengths, lengths)].tobytes()


def slices(text: str) -> Iterator[str]:
    """Parts of a text, cut only between a word and a space, where no match of the split pattern reaches across."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + SLICE)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


@functools.lru_cache(maxsize=2)
def _pairs(content: bytes, pattern: str) -> BytePairs:
    return BytePairs(read_ranks(content), pattern)


def encoder(df: DataFrame, ranks_path: str, pattern: str = SPLIT, decode: bool = False):
    """A function from a text column to a column of packed ids or, with `decode`, of structs (ids, decoded).

    The driver reads the rank file and broadcasts it; a vocabulary file has a fixed size of about a megabyte.
    """
    content = _broadcast(df, ranks_path)

    def encoded(batches: Iterator[pd.Series]) -> Iterator[list[bytes]]:
        pairs = _pairs(content.value, pattern)
        return (list(pairs.encode(texts)) for texts in batches)

    @F.pandas_udf("binary")
    def ids_only(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in encoded(batches):
            yield pd.Series(ids, dtype=object)

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = Bytes(_pairs(content.value, pattern).ranks)
        for ids in encoded(batches):
            yield pd.DataFrame({"ids": ids, "decoded": [*map(tokens.decode, ids)]}, dtype=object)

    return lambda text: (both if decode else ids_only)(F.coalesce(text, F.lit("")))


def decoder(df: DataFrame, ranks_path: str):
    """A function from a column of packed ids to the bytes that they stand for; null ids give null."""
    content = _broadcast(df, ranks_path)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = Bytes(read_ranks(content.value))
        for ids in batches:
            yield pd.Series([None if x is None else tokens.decode(x) for x in ids], dtype=object)

    return decode


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`df` and the packed token ids of its text column, in a column that replaces one of the same name."""
    return df.withColumn(ids, encoder(df, ranks_path)(df[text]))


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """`df` and the bytes that its packed ids stand for, in a column that replaces one of the same name."""
    return df.withColumn(decoded, decoder(df, ranks_path)(df[ids]))


def n_tokens(ids: Column) -> Column:
    """Number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")


def _broadcast(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
