"""Tokenizes texts chunk by chunk, with each worker remembering the chunks that it has met."""

from __future__ import annotations

from collections.abc import Callable, Sequence

#: New chunks after which a worker forgets those that it has not met since as many before.
LIMIT = 200_000


class Remembered:
    """What `make` gives for chunks, made once for each while it is remembered.

    `make` takes a list of chunks and returns a value for each. It has to give the same whatever stands around a chunk.
    """

    def __init__(self, make: Callable[[list[str]], Sequence], limit: int = LIMIT):
        self.make, self.limit = make, limit
        self.known: dict[str, object] = {}
        self.before: dict[str, object] = {}

    def learn(self, texts: Sequence[list[str]]) -> dict[str, object]:
        """The values of at least all chunks of these texts."""
        if len(self.known) > self.limit:
            self.before, self.known = self.known, {}
        new = set().union(*texts).difference(self.known)
        again = new.intersection(self.before)
        self.known.update((chunk, self.before[chunk]) for chunk in again)
        new = list(new - again)
        self.known.update(zip(new, self.make(new), strict=True))
        return self.known
