"""Documents that hold passages of a benchmark, exact or rephrased, by latent semantic retrieval.

Documents are read as passages of WINDOW words that overlap by half. With TF-IDF weights, over the words of the benchmark
that few documents use, the passages and the benchmark's items form a matrix; its leading singular vectors come from a
randomised decomposition, whose products are summed over all passages of the corpus. Items and passages are compared in
that latent space. There each item is looked for in stretches of half-passages that are long enough to hold all of it. A
stretch that holds enough of an item is a candidate, and is then checked on its words: how much of the item is a common
subsequence, and whether the item's answer is there too.

The corpus is read three times, as word numbers of the benchmark: to count documents, to decompose, and to search. Each time
tasks hand on one sum or their finds; sums have the size of the benchmark's vocabulary, and are added in a tree. Items are
taken in blocks of BLOCK, so that size is bounded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 64
STEP = WINDOW // 2
BLOCK = 250
#: Items that have one bound together, by which most stretches are passed over.
GROUP = 16
#: Words in more than this share of the documents say little about an item; but each item keeps its rarest LEAST words.
COMMON, LEAST = 0.02, 8
#: Latent dimensions besides one for each item.
EXTRA = 64
#: Signs that end words, and sentences.
SPACES = bytes(32 if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128 else c for c in range(256))
SENTENCE = re.compile(r"[.?!\n]+")
FINDS = "id long, item_id long, coverage double, answer double, first_word long"


def words(text: str) -> list[bytes]:
    """Words in lower case, without punctuation."""
    return text.lower().encode().translate(SPACES).split()


@dataclass
class Items:
    """A block of benchmark items, and what the corpus says about their words."""

    ids: list[int]
    texts: list[list[bytes]]
    answers: list[list[bytes]]
    number: dict[bytes, int] = field(init=False)
    weight: np.ndarray = field(init=False)
    held: np.ndarray = field(init=False)
    most: list[np.ndarray] = field(init=False)
    spans: list[tuple[int, np.ndarray]] = field(init=False)

    def __post_init__(self):
        self.number = {word: i for i, word in enumerate(sorted({word for text in self.texts for word in text}))}
        # Half-passages that hold an item wherever it begins, and the items that need so many.
        halves = np.array([max(2, -(-len(text) // STEP) + 1) for text in self.texts])
        self.spans = [(int(n), np.flatnonzero(halves == n)) for n in np.unique(halves)]

    def columns(self, text: list[bytes]) -> np.ndarray:
        """The number of each word of a text; words that no item has share the last number."""
        return np.fromiter(map(self.number.get, text, repeat(len(self.number))), np.int64, len(text))

    def weigh(self, documents: np.ndarray, total: int) -> None:
        """Sets the weights, by the number of documents that have each word."""
        idf = np.log((1 + total) / (1 + documents)) + 1
        telling = documents <= COMMON * total
        for text in self.texts:
            own = np.unique(self.columns(text))
            telling[own[np.argsort(documents[own], kind="stable")[:LEAST]]] = True
        telling[-1] = False
        self.weight = np.where(telling, idf, 0)

    def rows(self) -> np.ndarray:
        """TF-IDF vectors of the items."""
        return np.stack([np.bincount(self.columns(text), minlength=len(self.weight)) * self.weight for text in self.texts])

    def place(self, latent: np.ndarray) -> None:
        """Sets the share of each item that one use of a word holds in the latent space, and for each group the largest."""
        probes = self.rows() @ latent
        self.held = ((self.weight[:, None] * latent) @ (probes / np.maximum((probes**2).sum(1), 1e-9)[:, None]).T).astype(np.float32)
        groups = [[own[i : i + GROUP] for i in range(0, len(own), GROUP)] for _, own in self.spans]
        self.most = [np.stack([self.held[:, group].max(1).clip(0) for group in part], axis=1) for part in groups]


def changes(values: np.ndarray) -> np.ndarray:
    """Places at which a run of equal values begins."""
    return np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)


def stretches(sums: np.ndarray, n: int) -> np.ndarray:
    """Sums over each `n` neighbours, or over all if there are fewer, from running sums that begin with 0."""
    n = min(n, len(sums) - 1)
    return sums[n:] - sums[:-n]


def summed(documents: DataFrame, partial: Callable[[Iterable[np.ndarray]], np.ndarray], items) -> np.ndarray:
    """The sum over all tasks of what `partial` makes of the word numbers of a task's documents."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (items.value.columns(words(text)) for batch in batches for text in batch.column("text").to_pylist())
        total = partial(texts)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["total"])

    return documents.select("text").mapInArrow(task, "total binary").rdd.map(lambda row: np.frombuffer(row.total, np.float32)).treeReduce(np.add, depth=4)


def longest_common_subsequence(item: list[int], text: list[int]) -> int:
    """Its length; one bit for each word of the item, so a word of the text costs a few operations."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = free = (1 << len(item)) - 1
    for word in text:
        if at := places.get(word, 0) & free:
            free = (free + at | free & ~at) & full
    return len(item) - free.bit_count()


def search(items, contained: float) -> Callable:
    """Finds of the documents that a task reads: the best passage for each document and item."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = items.value
        telling = block.weight > 0
        texts = [[c for c in block.columns(text).tolist() if telling[c]] for text in block.texts]
        answers = [{c for c in block.columns(text).tolist() if telling[c]} for text in block.answers]
        for batch in batches:
            found: dict[tuple[int, int], tuple[float, float, int]] = {}
            for id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                columns = block.columns(words(text))
                if not len(columns):
                    continue
                halves = np.arange(0, len(columns), STEP)
                at = np.flatnonzero(telling[columns])
                if not at.size:
                    continue
                own_half = at // STEP
                first = changes(own_half)
                # No item of a group can be held by more than the sum of the group's largest shares.
                near = []
                for (n, _), most in zip(block.spans, block.most, strict=True):
                    bound = np.zeros((len(halves) + 1, most.shape[1]))
                    bound[own_half[first] + 1] = np.add.reduceat(most[columns[at]], first, axis=0)
                    near.append(np.flatnonzero((stretches(np.cumsum(bound, axis=0), n) >= contained).any(1)))
                needed = np.zeros(len(halves), bool)
                for (n, _), starts in zip(block.spans, near, strict=True):
                    needed[np.minimum(starts[:, None] + np.arange(n), len(needed) - 1)] = True
                if not needed.any():
                    continue
                place = np.cumsum(needed) - 1
                at = at[needed[own_half]]
                rows = place[at // STEP]
                first = changes(rows)
                products = np.zeros((place[-1] + 2, len(block.ids)))
                products[rows[first] + 1] = np.add.reduceat(block.held[columns[at]], first, axis=0)
                products = np.cumsum(products, axis=0)
                for (n, own), starts in zip(block.spans, near, strict=True):
                    low = place[starts]
                    held = products[np.minimum(low + n, len(products) - 1)][:, own] - products[low][:, own]
                    for row, item in zip(*np.nonzero(held >= contained), strict=True):
                        start, item = int(starts[row]) * STEP, int(own[item])
                        size = len(block.texts[item])
                        part = columns[max(0, start - size) : start + n * STEP + size]
                        part = part[telling[part]].tolist()
                        coverage = longest_common_subsequence(texts[item], part) / len(texts[item])
                        answer = len(answers[item].intersection(part)) / len(answers[item]) if answers[item] else coverage
                        key = id, block.ids[item]
                        found[key] = max(found.get(key, (0.0, 0.0, 0)), (coverage, answer, -start))
            rows = [(id, item, coverage, answer, -start) for (id, item), (coverage, answer, start) in found.items()]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], ["id", "item_id", "coverage", "answer", "first_word"])

    return task


def decompose(documents: DataFrame, items, rank: int) -> np.ndarray:
    """The leading singular vectors, over words, of the matrix of all passages and items.

    One product with the matrix and its transpose, applied to a random basis, is enough to recover them (Nyström).
    """
    block = items.value
    basis = np.linalg.qr(np.random.default_rng(5).normal(size=(len(block.weight), rank)))[0]
    weighted = block.weight[:, None] * basis

    def partial(texts: Iterable[np.ndarray]) -> np.ndarray:
        total = np.zeros(weighted.shape)
        telling = items.value.weight > 0
        for columns in texts:
            half = np.arange(len(columns)) // STEP
            kept = telling[columns]
            if not kept.any():
                continue
            columns, half = columns[kept], half[kept]
            starts = changes(half)
            sums = np.zeros((half[-1] + 3, rank))
            sums[half[starts] + 1] = np.add.reduceat(weighted[columns], starts, axis=0)
            # A word counts in both passages that it is in, so it meets its own half twice and each half beside it once.
            around = sums[:-2] + 2 * sums[1:-1] + sums[2:]
            order = np.argsort(columns, kind="stable")
            columns = columns[order]
            starts = changes(columns)
            total[columns[starts]] += np.add.reduceat(around[half[order]], starts, axis=0)
        return total.ravel()

    product = block.weight[:, None] * summed(documents, partial, items).reshape(weighted.shape)
    own = block.rows()
    # Items weigh as much as the corpus, so that the space keeps a direction for each, were it in one document only.
    scale = np.linalg.norm(product) / max(np.linalg.norm(own.T @ (own @ basis)), 1e-9)
    product += max(scale, 1.0) * own.T @ (own @ basis)
    core = basis.T @ product
    values, axes = np.linalg.eigh((core + core.T) / 2)
    kept = values > 1e-6 * values[-1]  # sums in single precision say nothing about smaller ones
    return np.linalg.svd(product @ (axes[:, kept] / np.sqrt(values[kept])), full_matrices=False)[0]


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", copied: float = 0.8, rephrased: float = 0.5, contained: float = 0.4
) -> DataFrame:
    """(id, item_id, coverage, answer, first_word): each document and benchmark item that it holds.

    `coverage` is the share of the item's telling words that stand in the document in the item's order, `answer` the share of
    those of its last sentence, and `first_word` the place of the stretch. An item is there if its coverage is at least
    `copied`, or at least `rephrased` with an answer of at least `copied`. A stretch is looked at if it holds `contained` of
    the item's weight in the latent space. Null and empty texts and items hold nothing; `benchmark` has item_id and text.
    """
    corpus = documents.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    context = documents.sparkSession.sparkContext
    found = documents.sparkSession.createDataFrame([], FINDS)
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct().orderBy("item_id", "text")
    rows = [row for row in rows.toLocalIterator() if words(row.text)]
    for start in range(0, len(rows), BLOCK):
        block = rows[start : start + BLOCK]
        sentences = [[part for part in SENTENCE.split(row.text) if words(part)] for row in block]
        items = Items([row.item_id for row in block], [words(row.text) for row in block], [words(parts[-1]) if parts else [] for parts in sentences])
        shared = context.broadcast(items)

        def count(texts: Iterable[np.ndarray], size: int = len(items.number) + 1) -> np.ndarray:
            seen = np.zeros(size + 1)
            for columns in texts:
                seen[np.unique(columns)] += 1
                seen[-1] += 1
            return seen

        counts = summed(corpus, count, shared)
        items.weigh(counts[:-1], int(counts[-1]))
        shared = context.broadcast(items)
        items.place(decompose(corpus, shared, min(len(items.weight), len(items.ids) + EXTRA)))
        found = found.union(corpus.mapInArrow(search(context.broadcast(items), contained), FINDS))
    best = found.groupBy("id", "item_id").agg(F.max(F.struct("coverage", "answer", (-F.col("first_word")).alias("back"))).alias("best"))
    return (
        best.select(F.col("id").alias(id), "item_id", "best.coverage", "best.answer", (-F.col("best.back")).alias("first_word"))
        .where((F.col("coverage") >= copied) | (F.col("coverage") >= rephrased) & (F.col("answer") >= copied))
    )
