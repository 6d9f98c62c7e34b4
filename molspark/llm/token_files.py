"""Token ids of a corpus in binary files, in the order of the documents.

A file is a series of segments. Each holds whole documents, about 250,000 ids, and can be read without the others:

    4 bytes     b"TIDS"
    6 x uint64  write task, ids of that task before this segment, documents, ids, blocks, exceptions
    int64[]     number of each document
    uint64[]    ids of each document
    uint64[]    where each block starts in the packed part: the index by which a reader goes to any id
    uint32[]    smallest id of each block
    uint8[]     bits for each id of a block
    bytes       the packed part: blocks of 128 ids, less the block's smallest, lowest bit first
    uint64[]    exceptions: places, counted over the segment, of ids that need more bits
    uint32[]    exceptions: what these ids are above the block's smallest
    32 digits   write task, and ids of that task up to here, as text
    newline

The width of a block is what nine tenths of its ids need; the rest are exceptions. Numbers are little-endian. Spark's own
writer makes the files, so a lost or repeated task leaves nothing behind, and any file system that Spark knows will do.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from molspark.llm.token_alignment import byte_level

MAGIC = b"TIDS"
BLOCK = 128
#: Of the ids of a block in order of size, the one that sets the width.
PERCENTILE = BLOCK * 9 // 10
#: Ids after which a segment ends, with the document that reaches them.
SEGMENT = 1 << 18
SEGMENTS_PER_FILE = 64
#: Words that each worker remembers before it starts afresh.
REMEMBERED = 400_000
DIGITS = 16


def bit_widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1]


def packed(blocks: np.ndarray, width: int) -> np.ndarray:
    """The lowest `width` bits of the ids of blocks of equal width: a row of bytes for each block."""
    bits = (blocks[:, :, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    return np.packbits(bits.reshape(len(blocks), -1), axis=1, bitorder="little")


def unpacked(rows: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(rows, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
    ids = np.zeros((len(rows), BLOCK), np.uint32)
    for bit in range(width):
        ids |= bits[:, :, bit].astype(np.uint32) << np.uint32(bit)
    return ids


def write_segment(task: int, before: int, numbers: list[int], texts: list[bytes]) -> bytes:
    """One segment. `texts` holds each document's ids as little-endian uint32."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    blocks = np.pad(ids, (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK) if len(ids) else ids.reshape(0, BLOCK)
    least = blocks.min(1, initial=2**32 - 1)
    above = blocks - least[:, None]
    widths = bit_widths(np.partition(above, PERCENTILE, axis=1)[:, PERCENTILE])
    sizes = widths * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    body = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        body[starts[own][:, None] + np.arange(width * BLOCK // 8)] = packed(above[own], width)
    odd = np.flatnonzero(bit_widths(above) > widths[:, None])
    header = np.array([task, before, len(texts), len(ids), len(blocks), len(odd)], "<u8")
    fields = [
        header, np.array(numbers, "<i8"), np.array([len(x) // 4 for x in texts], "<u8"), starts.astype("<u8"), least.astype("<u4"),
        widths.astype(np.uint8), body, odd.astype("<u8"), above.ravel()[odd].astype("<u4"),
    ]
    return b"".join([MAGIC, *(x.tobytes() for x in fields), b"%0*d%0*d" % (DIGITS, task, DIGITS, before + len(ids))])


def read_segments(content: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each segment of a file: write task, ids of that task before it, numbers and lengths of its documents, and all ids."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, count, at)
        at += found.nbytes
        return found

    while at < len(content):
        if content[at : at + 4] != MAGIC:
            raise ValueError(f"no segment at byte {at}")
        at += 4
        task, before, n_docs, n_ids, n_blocks, n_odd = take("<u8", 6).tolist()
        numbers, lengths, starts, least, widths = take("<i8", n_docs), take("<u8", n_docs), take("<u8", n_blocks), take("<u4", n_blocks), take("u1", n_blocks)
        body = take("u1", int(widths.astype(np.int64).sum()) * BLOCK // 8)
        blocks = np.zeros((n_blocks, BLOCK), np.uint32)
        for width in np.unique(widths[widths > 0]).tolist():
            own = np.flatnonzero(widths == width)
            blocks[own] = unpacked(body[starts[own].astype(np.int64)[:, None] + np.arange(width * BLOCK // 8)], width)
        places = take("<u8", n_odd).astype(np.int64)
        blocks.ravel()[places] = take("<u4", n_odd)
        at += 2 * DIGITS + 1
        yield task, before, numbers, lengths, (blocks + least[:, None]).ravel()[:n_ids]


class Words(dict):
    """Packed ids of words, by a tokenizer that lowers cases and drops white space, so that each word can be encoded on its own.

    Words are remembered. A new one of letters, maybe with stops or commas behind it, is looked up by its lower-case letters.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        self.spelling = {byte: letter for letter, byte in byte_level().items()}
        self.parts: dict[str, bytes] = {}

    def letters(self, letters: str) -> bytes:
        """Ids of lower-case letters: one piece, which goes straight to the tokenizer's merges, byte by byte."""
        if (ids := self.parts.get(letters)) is None:
            if len(self.parts) > REMEMBERED:
                self.parts.clear()
            raw = letters if letters.isascii() else unicodedata.normalize("NFC", letters).encode().decode("latin-1").translate(self.spelling)
            ids = self.parts[letters] = array("I", [token.id for token in self.merge(raw)]).tobytes()
        return ids

    def any(self, text: str) -> bytes:
        (made,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", made.ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        letters = word.rstrip(".,")
        # The lower case of these two depends on what stands around them, or is more than a letter.
        if len(word) > 100 or not letters.isalpha() or "İ" in letters or "Σ" in letters:
            ids = self.any(word)
        else:
            ids = self.letters(letters.lower()) + (self[word[len(letters) :]] if len(letters) < len(word) else b"")
        if len(word) <= 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def _words(tokenizer: str) -> Words:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
    return Words(Tokenizer.from_str(tokenizer))


def write_tokens(documents: DataFrame, tokenizer_path: str, path: str, end_id: int, number: str = "doc_id", text: str = "text") -> None:
    """Encodes every text, puts `end_id` behind each, and writes the ids to a new folder `path` in ascending order of `number`.

    The tokenizer has to be one that drops white space and joins nothing across it. A null text is empty and has the end id
    alone. Repeated rows are documents of their own; of equal numbers, the lesser text is first. Null numbers are refused.
    An empty table gives a folder without segments.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer.value)
        end = array("I", [end_id]).tobytes()
        task, before = TaskContext.get().partitionId(), 0
        numbers, texts, size = [], [], 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([write_segment(task, before, numbers, texts)], pa.binary())], ["segment"])

        for batch in batches:
            for own, text in zip(*batch.columns, strict=True):
                numbers.append(own.as_py())
                texts.append(words.encode(text.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT:
                    yield segment()
                    numbers, texts, before, size = [], [], before + size, 0
        if texts:
            yield segment()

    rows = documents.select(F.col(number).cast("long").alias("number"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("number").sortWithinPartitions("number", "text")
    made = ordered.mapInArrow(segments, "segment binary").select(F.col("segment").cast("string"))
    made.write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids) of each document in the files: `start` is the number of ids before it.

    The driver holds one number for each task that wrote files.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select("content")
    digits = [F.substring("content", -end, DIGITS).cast("string").cast("long") for end in (2 * DIGITS + 1, DIGITS + 1)]
    starts, total = {}, 0
    for task, ids in files.select(digits[0].alias("task"), digits[1].alias("ids")).groupBy("task").agg(F.max("ids")).orderBy("task").collect():
        starts[task] = total
        total += ids
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for task, before, numbers, lengths, ids in read_segments(content.as_py()):
                    ends = np.cumsum(lengths.astype(np.int64))
                    first = ends - lengths.astype(np.int64)
                    raw = ids.astype("<u4").tobytes()
                    texts = [raw[4 * a : 4 * b] for a, b in zip(first.tolist(), ends.tolist(), strict=True)]
                    columns = [numbers, first + starts[task] + before, ends - first, texts]
                    yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, schema, strict=True)], schema=schema)

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, token_ids binary")
