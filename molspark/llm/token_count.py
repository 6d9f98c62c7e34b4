"""Token counts of whole texts under a BPE vocabulary of pieces, without making the tokens.

The vocabulary is compiled, as texts need it, into a deterministic transducer that reads characters. A state holds
what can still matter: for every place where a token could have begun, the part of it read so far, the token before
it and the tokens emitted up to there, relative to the latest place. Each transition is annotated with the number of
tokens that it emits. This works because the last token of an encoding is the only one that may follow the encoding
of what stands before it: two tokens may be neighbours if their joined text is encoded as these two.

A text is cut into chunks. A chunk's state map says which state and how many tokens it leads to. No piece reaches from
other characters into white space, so a chunk that opens with a space maps every state alike, to one remembered count;
the maps of a batch are then composed by one prefix sum over all its chunks, read off where the texts end.

The counts are those of the sentencepiece library for a BPE model with byte fallback and without a normalizing table,
such as the common 32,000-piece vocabularies: spaces are kept, one is put before the text, and strings that look like
control tokens are ordinary text. A null or empty text has no tokens. There is no shuffle.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: A chunk opens with white space or is one line break; none of these is joined with what stands before it.
CHUNKS = re.compile(r"▁*[^▁\n]+|\n|▁+").findall
#: Characters whose chunks are held at once.
BATCH = 1_000_000
#: Chunks, and transducer states, that each worker remembers before it starts afresh.
REMEMBERED = 250_000
STATES = 250_000

#: A place where a token may begin: the part read since, the token before it, and tokens emitted there less those at the end.
Start = tuple[str, str, int]


class Transducer(dict):
    """Maps each chunk to the number of tokens that it emits, and remembers it."""

    def __init__(self, pieces: Sequence[str]):
        """`pieces`: the mergeable pieces, those that merge first in front."""
        super().__init__()
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or any("\n" in piece for piece in pieces):
            raise ValueError("a piece reaches from other characters into white space; chunks can't be counted apart")
        self.rank = {piece: i for i, piece in enumerate(pieces)}
        self.parts = {piece[:end] for piece in pieces for end in range(1, len(piece))}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forgets the compiled states."""
        self.shared: dict[Start, Start] = {}
        self.states: dict[tuple[Start, ...], int] = {}
        self.starts: list[tuple[Start, ...]] = []
        self.next: list[dict[str, tuple[int, int]]] = []
        self.state([("", "", 0)])

    def state(self, starts: list[Start]) -> int:
        starts = tuple(map(self.shared.setdefault, starts, starts))
        if (at := self.states.get(starts)) is None:
            at = self.states[starts] = len(self.starts)
            self.starts.append(starts)
            self.next.append({})
        return at

    def encode(self, text: str) -> list[str]:
        """Pieces of a short text, by merging neighbours: the rule that the transducer is compiled from."""
        tokens = list(text)
        while True:
            ranks = [self.rank.get(a + b, len(self.rank)) for a, b in zip(tokens, tokens[1:])]
            if not ranks or (least := min(ranks)) == len(self.rank):
                return tokens
            at = ranks.index(least)
            tokens[at : at + 2] = [tokens[at] + tokens[at + 1]]

    def may_follow(self, left: str, right: str) -> bool:
        if not left:
            return self.encode(right) == [right] if len(right) > 1 else True
        if (known := self.neighbours.get((left, right))) is None:
            if len(self.neighbours) > REMEMBERED:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self.encode(left + right) == [left, right]
        return known

    def step(self, state: int, char: str) -> tuple[int, int]:
        """Compiles one transition: the next state, and the tokens by which the count grows."""
        if char not in self.rank and char not in self.parts:  # spelled in bytes; nothing merges with it
            last, total = "", len(char.encode())
            found = [("", last, 0)]
        else:
            read = [(part + char, last, count) for part, last, count in self.starts[state]]
            ends = [(x, count + 1) for x, last, count in read if (len(x) == 1 or x in self.rank) and self.may_follow(last, x)]
            (last, total), = ends
            found = [("", last, 0), *((x, before, count - total) for x, before, count in read if x in self.parts)]
        move = self.next[state][char] = self.state(found), total
        return move

    def run(self, chunk: str, state: int = 0) -> tuple[int, int]:
        """The chunk's state map at one state: where it leads, and the tokens emitted."""
        total = 0
        for char in chunk:
            move = self.next[state].get(char) or self.step(state, char)
            state = move[0]
            total += move[1]
        return state, total

    def __missing__(self, chunk: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        if len(self.starts) > STATES:
            self.reset()
        count = self.run(chunk)[1]
        if len(chunk) < 100:
            self[chunk] = count
        return count

    def counts(self, texts: Sequence[str]) -> np.ndarray:
        """Tokens of each text."""
        emitted = [0]
        for start, end in batches(texts):
            chunks = [CHUNKS(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts[start:end]]
            sums = np.cumsum([0, *map(self.__getitem__, chain.from_iterable(chunks))])
            emitted += (emitted[-1] + sums[np.cumsum([*map(len, chunks)])]).tolist()
        return np.diff(emitted)


def batches(texts: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about BATCH characters."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size > BATCH or end == len(texts):
            yield start, end
            start, size = end, 0


@functools.lru_cache(maxsize=2)
def _transducer(model: bytes) -> Transducer:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(pieces.vocab_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
    return Transducer([pieces.id_to_piece(i) for i in sorted(ids, key=pieces.get_score, reverse=True)])


def count_tokens(df: DataFrame, model_path: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """`df` and the number of tokens of its text column, in a column that replaces one of the same name.

    The driver reads the model file and broadcasts it; it has a fixed size of about half a megabyte.
    """
    with open(model_path, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def counted(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = _transducer(model.value)
        for texts in columns:
            yield pd.Series(transducer.counts(texts.tolist()), dtype="int64")

    return df.withColumn(count, counted(F.coalesce(df[text], F.lit(""))))
