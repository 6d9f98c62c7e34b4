"""Near-duplicate documents, by MinHash signatures in an LSH forest.

1. Each text becomes its set of distinct word shingles. Texts with equal sets form a class, which goes on as one row.
2. Classes are sorted by their signature in several orders, each starting at another place of the signature. Neighbours
   in an order share the longest prefixes. Up to `window` neighbours that share at least `DEPTH` values are candidates,
   so where many classes share a prefix, only those that share a deeper one still meet: the depth adapts to the region.
3. Where more classes share a prefix than a window holds, each is also compared with the most central of them, the pivot.
   Edited copies are often alike only through their original, and that is the pivot.
4. Candidates whose signatures agree enough are confirmed on their full sets; confirmed links are joined to components.
5. Classes around one pivot that are still in different components are compared with each other, all of them. A set is
   known by its difference from the pivot's, which is small, so whole blocks of sets are compared exactly at once.

The orders are range partitions, so a group of any size is spread over tasks and read in a stream, with no row per pair
of its members. Classes that share no prefix with another drop out before the signatures are sorted. The last step takes time
with the square of a group that no link holds together, but makes rows only for blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from molspark.functions.components import connected_components
from molspark.functions.store import stored

SHINGLE = 5
ORDERS = 16
#: Signature values in front of which each order starts, and those that candidates share at least.
STEP, DEPTH = 8, 3
#: Hash values of ids by which texts are picked before a shuffle: about 20 MB as a broadcast table, if all occur.
BUCKETS = 1 << 20
#: Signatures from which a region's usual one is made.
SAMPLES = 9
#: Shingles that the differences in one block hold, about, and rows that it has at most, about.
BLOCK, BLOCK_ROWS = 250_000, 1000
#: Share by which signatures may fall short of the similarity that is asked for: about six standard deviations at 0.85, five at 0.8.
SLACK = 0.19
FACTORS = (np.random.default_rng(7).integers(0, 2**31, ORDERS * STEP, dtype=np.uint32) * 2 + 1)[:, None]
MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(dict):
    """A 64-bit hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


WORDS = Words()


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text: of the whole text if it has fewer words, none if it has none."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    if not size:
        return hashes
    found = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        found = (found ^ hashes[k : k + len(found)]) * MIX
        found ^= found >> np.uint64(29)
    return np.unique(found)


def signature(found: np.ndarray) -> bytes:
    """Two bytes of the least shingle under each permutation."""
    low = (found >> np.uint64(16)).astype(np.uint32)
    least = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    for start in range(0, len(low), 8192):
        np.minimum(least, (low[start : start + 8192] * FACTORS).min(1), out=least)
    return ((least * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype(">u2").tobytes()


@F.pandas_udf(T.StructType().add("n", T.LongType()).add("same", T.BinaryType()).add("signature", T.BinaryType()))
def sketch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingles(text)
        rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found) if len(found) else b""))
    return pd.DataFrame(rows, columns=["n", "same", "signature"])


@F.pandas_udf(T.BinaryType())
def shingle_set(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(text).tobytes() for text in texts], dtype=object)


@F.pandas_udf(T.LongType())
def shared(left: pd.Series, right: pd.Series) -> pd.Series:
    pairs = ((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(left, right, strict=True))
    return pd.Series([len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs], dtype="int64")


@F.pandas_udf(T.BinaryType())
def usual(samples: pd.Series) -> pd.Series:
    """The most frequent value at each place of some signatures."""
    rows = []
    for sample in samples:
        values = np.stack([np.frombuffer(one, ">u2") for one in sample])
        votes = (values[:, None] == values).sum(1)
        rows.append(values[votes.argmax(0), np.arange(values.shape[1])].tobytes())
    return pd.Series(rows, dtype=object)


@F.pandas_udf(T.IntegerType())
def agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    """Places at which two signatures have the same value."""
    return pd.Series([int((np.frombuffer(a, ">u2") == np.frombuffer(b, ">u2")).sum()) for a, b in zip(left, right, strict=True)], dtype="int32")


@F.pandas_udf(T.BinaryType())
def difference(left: pd.Series, right: pd.Series) -> pd.Series:
    """Shingles that only one of two sets has."""
    pairs = ((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(left, right, strict=True))
    return pd.Series([np.setxor1d(a, b, assume_unique=True).tobytes() for a, b in pairs], dtype=object)


def linked(left: list[dict], right: list[dict], percent: int) -> set[tuple[int, int]]:
    """Links between the components of two blocks of sets, as many as join what belongs together."""
    own, other = ([np.frombuffer(row["differs"], np.uint64) for row in rows] for rows in (left, right))
    columns = np.intersect1d(np.concatenate(own), np.concatenate(other))

    def table(sets: list[np.ndarray], part: np.ndarray) -> np.ndarray:
        values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(one) for one in sets])
        at = np.minimum(np.searchsorted(part, values), len(part) - 1)
        met = part[at] == values
        found = np.zeros((len(sets), len(part)), np.float32)
        found[rows[met], at[met]] = 1
        return found

    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(columns), 4096):
        part = columns[start : start + 4096]
        common += table(own, part) @ table(other, part).T
    total = np.add.outer([row["n"] for row in left], [row["n"] for row in right])
    apart = np.add.outer([len(one) for one in own], [len(one) for one in other]) - 2 * common.astype(np.int64)
    both = (total - apart) // 2
    names, others = (np.array([row["component"] for row in rows]) for rows in (left, right))
    alike = (100 * both >= percent * (total - both)) & (names[:, None] != others)
    # Each round takes one link for each row, and leaves out what these have joined.
    found: set[tuple[int, int]] = set()
    while (rows := np.flatnonzero(alike.any(1))).size:
        for a, b in set(zip(names[rows].tolist(), others[alike[rows].argmax(1)].tolist(), strict=True)):
            found.add((a, b))
            low, high = min(a, b), max(a, b)
            names[names == high] = low
            others[others == high] = low
        alike &= names[:, None] != others
    return found


def neighbours(window: int, percent: int):
    """Candidate pairs among rows that arrive in the order of a tree."""
    least = max(0.0, percent / 100 - SLACK) * len(FACTORS)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            tree, ids, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("tree", "id", "n"))
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u2").reshape(len(ids), -1)
            now = (tree, ids, n, values)
            new = len(ids)
            tree, ids, n, values = now = now if kept is None else tuple(map(np.concatenate, zip(kept, now, strict=True)))
            prefix = values[np.arange(len(ids))[:, None], tree[:, None] * STEP + np.arange(DEPTH)]
            found = []
            for back in range(1, min(window, len(ids) - 1) + 1):
                a, b = slice(0, -back), slice(back, None)
                at = np.flatnonzero((tree[a] == tree[b]) & (prefix[a] == prefix[b]).all(1))
                at = at[at + back >= len(ids) - new]
                if not at.size:
                    break
                at = at[100 * np.minimum(n[at], n[at + back]) >= percent * np.maximum(n[at], n[at + back])]
                at = at[(values[at] == values[at + back]).sum(1) >= least]
                found.append(np.sort(np.stack([ids[at], ids[at + back]]), axis=0))
            kept = tuple(x[-window:] for x in now)
            low, high = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["low", "high"])

    return pairs


def near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 85, window: int = 16) -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of `df`.

    Words are what stands between ASCII white space, with A-Z in lower case. Two texts are linked if `percent` of the
    union of their shingle sets is in both. `component_id` is the smallest id that links lead to, and the row that has it
    is kept. Null, empty and blank texts have no shingles, are linked with nothing and are kept. Ids are whole numbers;
    rows that repeat an id have one component if their texts are alike.
    """
    texts = df.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = stored(texts.select("id", sketch("text").alias("s")).select("id", "s.*"))
    classes = stored(
        rows.where("n > 0").groupBy("same").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("signature").alias("signature")).where("id is not null")
    )

    size = 2 * STEP
    keys = classes.select("id", F.posexplode(F.array(*[F.substring("signature", t * size + 1, 2 * DEPTH) for t in range(ORDERS)])).alias("tree", "key"))
    crowded = keys.groupBy("tree", "key").agg(F.count("*").alias("rows")).where("rows > 1")
    near = keys.join(crowded, ["tree", "key"], "left_semi").groupBy("id").agg(F.collect_list("tree").alias("trees"))
    places = stored(classes.join(near, "id").select("id", "n", "signature", F.explode("trees").alias("tree")))
    order = [F.col("tree"), F.expr(f"concat(substring(signature, tree * {size} + 1), substring(signature, 1, tree * {size}))"), F.col("id")]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = places.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(neighbours(window, percent), "low long, high long")
    around = stored(_around_pivots(places, window))
    to_pivot = around.where(F.col("agreed") >= max(0.0, percent / 100 - SLACK) * len(FACTORS)).where("id <> pivot")
    pairs = stored(candidates.union(to_pivot.select(F.least("id", "pivot"), F.greatest("id", "pivot"))).distinct())

    members = pairs.select(F.explode(F.array("low", "high")).alias("id")).union(around.select("id")).distinct()
    # Most texts have no candidate. Members' hashes keep them out of the shuffle; there are BUCKETS at most, so they can be broadcast.
    bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS))
    likely = texts.withColumn("bucket", bucket).join(F.broadcast(members.select(bucket.alias("bucket")).distinct()), "bucket", "left_semi")
    sets = stored(
        likely.join(members, "id", "left_semi").groupBy("id").agg(F.first("text").alias("text")).select("id", shingle_set("text").alias("set"))
    )
    confirmed = (
        pairs.join(sets.select(F.col("id").alias("low"), F.col("set").alias("low_set")), "low")
        .join(sets.select(F.col("id").alias("high"), F.col("set").alias("high_set")), "high")
        .select("low", "high", shared("low_set", "high_set").alias("both"), ((F.octet_length("low_set") + F.octet_length("high_set")) / 8).cast("long").alias("total"))
        .where(f"100 * both >= {percent} * (total - both)")
    )
    components = stored(connected_components(confirmed, "low", "high"))
    links = stored(_links_around_pivots(around, components, sets, percent))
    if not links.isEmpty():
        joined = connected_components(links, "low", "high").toDF("component", "least")
        lone = links.select(F.explode(F.array("low", "high")).alias("node")).distinct().join(components, "node", "left_anti")
        known = components.union(lone.select("node", F.col("node").alias("component")))
        components = known.join(joined, "component", "left").select("node", F.coalesce("least", "component").alias("component"))
    named = classes.join(components, classes["id"] == components["node"], "left").select("same", F.coalesce("component", "id").alias("component"))
    return (
        rows.join(named, "same", "left")
        .select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(id).eqNullSafe(F.col("component_id")))
    )


def _around_pivots(places: DataFrame, window: int) -> DataFrame:
    """(pivot, id, agreed): the classes of each region that is wider than a window, and the most central one of them.

    The pivot agrees most with the region's usual signature. Regions of several orders mostly have the same pivot.
    """
    region = ["tree", "key"]
    placed = places.withColumn("key", F.expr(f"substring(signature, tree * {2 * STEP} + 1, {2 * DEPTH})"))
    wide = placed.groupBy(region).agg(F.count("*").alias("rows")).where(F.col("rows") > window + 1)
    placed = stored(placed.join(wide, region, "left_semi").select(*region, "id", "signature"))
    samples = [F.min_by("signature", F.xxhash64("id", F.lit(k))) for k in range(SAMPLES)]
    middle = placed.groupBy(region).agg(F.array(*samples).alias("samples")).select(*region, usual("samples").alias("usual"))
    central = placed.join(middle, region).select(*region, "id", "signature", agreement("signature", "usual").alias("score"))
    pivots = central.groupBy(region).agg(F.max(F.struct("score", "id", "signature")).alias("best"))
    pivots = pivots.select(*region, F.col("best.id").alias("pivot"), F.col("best.signature").alias("middle"))
    return placed.join(pivots, region).groupBy("pivot", "id").agg(F.first("signature").alias("signature"), F.first("middle").alias("middle")).select(
        "pivot", "id", agreement("signature", "middle").alias("agreed")
    )


def _links_around_pivots(around: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(low, high): links between components that have classes around the same pivot."""
    named = around.join(components.withColumnRenamed("node", "id"), "id", "left").select("pivot", "id", F.coalesce("component", "id").alias("component"))
    split = named.groupBy("pivot").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.max(F.expr("if(id = pivot, component, null)")).alias("inner"))
    split = split.where("least <> most").select("pivot", "inner")
    middle = split.join(sets.toDF("pivot", "middle"), "pivot")
    rows = stored(
        named.join(middle, "pivot").join(sets, "id").select(
            "pivot", "id", "component", (F.col("component") == F.col("inner")).alias("inner"), (F.octet_length("set") / 8).cast("long").alias("n"), difference("set", "middle").alias("differs")
        )
    )
    group = ["pivot", "inner"]
    sizes = rows.groupBy(group).agg(F.ceil(F.greatest(F.sum(F.octet_length("differs")) / (8 * BLOCK), F.count("*") / BLOCK_ROWS)).alias("blocks"))
    blocks = stored(
        rows.join(sizes, group)
        .groupBy("pivot", "inner", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("component", "n", "differs")).alias("rows"))
    )
    left = blocks.select("pivot", F.struct("inner", "block").alias("a"), F.col("rows").alias("left"))
    right = blocks.select("pivot", F.struct("inner", "block").alias("b"), F.col("rows").alias("right"))
    # What is linked with the pivot is in one component already.
    both = left.select("pivot", "a").join(right.select("pivot", "b"), "pivot").where("a <= b and not (a.inner and b.inner)")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column("left"), batch.column("right"), strict=True):
                found = sorted(linked(a.as_py(), b.as_py(), percent))
                yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], ["low", "high"])

    return both.join(left, ["pivot", "a"]).join(right, ["pivot", "b"]).select("left", "right").mapInArrow(compare, "low long, high long").distinct()
