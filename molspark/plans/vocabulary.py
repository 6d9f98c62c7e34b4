"""DFS8 vocabulary statistics and exports for machine learning.

All queries start from the DFS8 maps of current readable molecules, exploded to
(mol_id, feature, count).  Per-feature statistics are aggregations with
map-side combining; a per-feature table joined back to the per-molecule rows
is a plain join: common paths (a single carbon) occur in nearly every molecule,
and adaptive execution splits the partitions that they fill.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from molspark.functions.sql import bind, keep_where
from molspark.functions.store import stored
from molspark.operators.descriptors import canonical_key, with_descriptors
from molspark.operators.graph import with_molecule, with_reason
from molspark.operators.walks import lengths
from molspark.plans.descriptor_tables import CATS2D, DFS8, ECFC4, ECFC6
from molspark.plans.molecules import current_molecules
from molspark.sources.tables import latest_compounds, read_compounds, spread

#: Cells of the matrices that hold molecules by features, which bounds their memory.
CELLS = 4_000_000


def current_dfs8(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Current readable molecules with their DFS8 map."""
    return with_descriptors(current_molecules(spark, folder, *extra), [DFS8]).select("mol_id", *extra, "DFS8")


def dfs8_long(spark: SparkSession, folder: str) -> DataFrame:
    return current_dfs8(spark, folder).select("mol_id", F.explode("DFS8").alias("feature", "count"))


def _molecule_count(spark: SparkSession, folder: str) -> int:
    """Number of current readable molecules (one small job; the result is a scalar)."""
    rows = latest_compounds(read_compounds(spark, folder).select("mol_id", "batch_id", "loaded_at", "mol_file"))
    return with_reason(rows).where("mol_reason IS NULL").count()


def top_paths(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` path keys found in the most current molecules (a top-k report)."""
    support = dfs8_long(spark, folder).groupBy("feature").agg(F.count("*").alias("molecules"))
    top = support.orderBy(F.col("molecules").desc(), F.col("feature")).limit(k)
    w = Window.orderBy(F.col("molecules").desc(), F.col("feature"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "molecules")


def path_filter(spark: SparkSession, folder: str, feature: str = "C-N-C=O") -> DataFrame:
    """Current molecules whose DFS8 contains ``feature`` (either reading direction)."""
    key = canonical_key("path", feature).split("|", 1)[1]
    df = current_dfs8(spark, folder, "name")
    hits = df.select("mol_id", "name", F.col("DFS8").getItem(key).alias("count"))
    return keep_where(hits, F.col("count").isNotNull())


def vocabulary_of(long: DataFrame, min_molecules: int = 5) -> DataFrame:
    """Support and counts of each feature in rows (mol_id, feature, count), for features of enough molecules."""
    vocab = long.groupBy("feature").agg(
        F.count("*").alias("molecules"),
        F.sum("count").alias("occurrences"),
        F.max("count").alias("max_count"),
    )
    return vocab.where(F.col("molecules") >= min_molecules)


def feature_vocabulary(spark: SparkSession, folder: str, min_molecules: int = 5) -> DataFrame:
    return vocabulary_of(dfs8_long(spark, folder), min_molecules)


def dense_index(df: DataFrame, order: list, name: str) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without moving them to one task.

    Rows are range-partitioned and sorted; the row count of each partition gives
    its offset (one small aggregate collected to the driver, bounded by the
    partition count), and each row adds its position inside its partition.  The
    rows are stored first, since finding the ranges reads them once more.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = stored(df).repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("__pid", F.spark_partition_id()))
    sizes = {r["__pid"]: r["c"] for r in ranged.groupBy("__pid").agg(F.count("*").alias("c")).collect()}
    offsets, total = {}, 0
    for pid in sorted(sizes):
        offsets[pid] = total
        total += sizes[pid]
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    local = Window.partitionBy("__pid").orderBy(*order)
    return ranged.withColumn(
        name, (F.row_number().over(local) - 1 + offset_map[F.col("__pid")]).cast("long")
    ).drop("__pid")


def dictionary_of(vocab: DataFrame) -> DataFrame:
    """The features of a vocabulary with a column index each, those of most molecules first."""
    indexed = dense_index(vocab.select("feature", "molecules"), [F.col("molecules").desc(), F.col("feature")], "col_index")
    return indexed.select("feature", F.col("col_index").cast("int"), "molecules")


def feature_dictionary(spark: SparkSession, folder: str, min_molecules: int = 5) -> DataFrame:
    return dictionary_of(feature_vocabulary(spark, folder, min_molecules))


def sparse_matrix(spark: SparkSession, folder: str, min_molecules: int = 5) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(matrix cells, row index of every current readable molecule, dictionary).

    Molecules are described once, and get their row index before their features become rows.
    """
    mols = stored(current_dfs8(spark, folder))
    rows = dense_index(mols.select("mol_id"), [F.col("mol_id")], "row_index")
    dictionary = dictionary_of(vocabulary_of(mols.select("mol_id", F.explode("DFS8").alias("feature", "count")), min_molecules))
    cells = mols.join(rows, "mol_id").select("row_index", "mol_id", F.explode("DFS8").alias("feature", "value"))
    cells = cells.join(dictionary.select("feature", "col_index"), "feature")
    return cells.select("row_index", "col_index", "mol_id", "value"), rows, dictionary


def sparse_matrix_export(spark: SparkSession, folder: str) -> DataFrame:
    return sparse_matrix(spark, folder)[0]


def write_sparse_matrix(spark: SparkSession, folder: str, out: str, min_molecules: int = 5) -> None:
    """Write ``cells``, ``rows`` (mol_id to row_index) and ``dictionary`` under ``out``."""
    cells, rows, dictionary = sparse_matrix(spark, folder, min_molecules)
    cells.write.mode("errorifexists").parquet(f"{out}/cells")
    rows.write.mode("errorifexists").parquet(f"{out}/rows")
    dictionary.write.mode("errorifexists").parquet(f"{out}/dictionary")


def fold_expr(counts: str, bins: int = 1024) -> str:
    """Fold a feature-count map into ``bins`` bins by the first 8 MD5 bytes of each key.

    ``bins`` must divide 2**12 so the low bits of the 64-bit number come from its
    last three hexadecimal digits.
    """
    bin_of = f"pmod(cast(conv(substr(md5(e.key), 14, 3), 16, 10) AS int), {bins})"
    entries = f"sort_array(transform(map_entries({counts}), e -> named_struct('bin', {bin_of}, 'v', e.value)))"
    return bind(
        entries,
        "fe_",
        bind(
            "filter(transform(fe_, (x, i) -> IF(i = 0 OR fe_[i - 1].bin <> x.bin, i, -1)), i -> i >= 0)",
            "st_",
            "transform(st_, (s, j) -> named_struct('bin', fe_[s].bin, 'value', "
            "aggregate(slice(fe_, s + 1, coalesce(get(st_, j + 1), size(fe_)) - s), 0D, (a, y) -> a + y.v)))",
        ),
    )


def folded_vectors_of(bins: int):
    """A function of feature counts that folds them as `fold_expr` does, into sparse vectors.

    Features of a batch are hashed once each, however many molecules have them.
    """

    @F.arrow_udf(VectorUDT())
    def fold(counts: pa.Array) -> pa.Array:
        own = np.repeat(np.arange(len(counts)), np.diff(counts.offsets.to_numpy()))
        first, last = counts.offsets[0].as_py(), counts.offsets[-1].as_py()
        features = counts.keys[first:last].dictionary_encode()
        places = np.array([int(hashlib.md5(x.encode()).hexdigest()[13:16], 16) % bins for x in features.dictionary.to_pylist()], np.int64)
        cells, at = np.unique(own * bins + places[features.indices.to_numpy()], return_inverse=True)
        sums = np.bincount(at, counts.items[first:last].to_numpy(), len(cells))
        ends = pa.array(np.searchsorted(cells, np.arange(len(counts) + 1) * bins), pa.int32())
        columns = [
            pa.array(np.zeros(len(counts)), pa.int8()), pa.array(np.full(len(counts), bins), pa.int32()),
            pa.ListArray.from_arrays(ends, pa.array(cells % bins, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(sums, pa.float64())),
        ]
        return pa.StructArray.from_arrays(columns, ["type", "size", "indices", "values"])

    return fold


def folded_fingerprints(spark: SparkSession, folder: str, bins: int = 1024) -> DataFrame:
    if 4096 % bins:
        raise ValueError("bins must divide 4096")
    df = current_dfs8(spark, folder)
    return df.select("mol_id", F.inline(F.expr(fold_expr("DFS8", bins))))


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    mols = stored(current_dfs8(spark, folder))
    long = mols.select("mol_id", F.explode("DFS8").alias("feature", "count"))
    df_ = long.groupBy("feature").agg(F.count("*").alias("df"))
    n = mols.count()
    joined = long.join(df_, "feature").withColumn("n_mol", F.lit(n))
    return joined.select(
        "mol_id", "feature", "count",
        (F.col("count") * F.log(F.col("n_mol") / F.col("df"))).alias("weight"),
    )


def feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    # Each molecule also has one row without a feature, so that all are described and counted in one pass.
    entries = "concat(array(named_struct('key', cast(NULL AS string), 'value', cast(NULL AS double))), map_entries(DFS8))"
    stats = current_dfs8(spark, folder).select(F.inline(F.expr(entries)).alias("feature", "count")).groupBy("feature").agg(
        F.count("*").alias("molecules"),
        F.avg("count").alias("mean_present"),
        F.stddev_pop("count").alias("stddev_present"),
        F.sum("count").alias("total"),
    )
    stats = stored(stats)
    everything = stats.where("feature IS NULL").first()
    n = everything.molecules if everything else 0
    return stats.where("feature IS NOT NULL").withColumn("n_mol", F.lit(n)).select(
        "feature", "molecules", "mean_present",
        F.coalesce("stddev_present", F.lit(0.0)).alias("stddev_present"),
        (F.col("total") / F.col("n_mol")).alias("mean_all"),
    )


def pair_supports(features: list[str]):
    """A function of batches of feature lists that counts, for each two of ``features``, the lists that hold both.

    Lists are rows of a matrix with a column for each feature, whose product with itself has the counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, known = len(features), pa.array(features, pa.string())
        total = np.zeros((width, width), np.int64)
        rows = max(CELLS // max(width, 1), 1)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                lists = batch.column(0)[start : start + rows]
                place = pc.index_in(lists.flatten(), known)
                found = place.is_valid().to_numpy(zero_copy_only=False)
                held = np.zeros((len(lists), width), np.float32)
                held[np.repeat(np.arange(len(lists)), lengths(lists))[found], place.drop_null().to_numpy()] = 1
                total += (held.T @ held).astype(np.int64)
        a, b = np.nonzero(np.triu(total, 1))
        for start in range(0, len(a), 100_000):
            part = slice(start, start + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(a[part], pa.int32()), pa.array(b[part], pa.int32()), pa.array(total[a[part], b[part]])], ["a", "b", "support"])

    return count


def feature_cooccurrence(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    """Frequent DFS8 key pairs (support >= max(2, ceil(min_share * M))) with lift.

    Candidate pairs come only from keys that are frequent on their own, of which there are at most 1 / min_share times the
    keys of a molecule, however many molecules there are.  Each task counts the pairs of its molecules by a matrix product.
    """
    keys = stored(current_dfs8(spark, folder).select(F.map_keys("DFS8").alias("keys")))
    m = keys.count()
    s = max(2, math.ceil(Fraction(str(min_share)) * m))
    support = keys.select(F.explode("keys").alias("feature")).groupBy("feature").agg(F.count("*").alias("df"))
    frequent = sorted((row.feature, row.df) for row in support.where(F.col("df") >= s).collect())
    pairs = keys.mapInArrow(pair_supports([feature for feature, _ in frequent]), "a int, b int, support long")
    counted = pairs.groupBy("a", "b").agg(F.sum("support").alias("support")).where(F.col("support") >= s)
    named = spark.createDataFrame([(i, *row) for i, row in enumerate(frequent)], "place int, feature string, df long")
    out = counted.join(F.broadcast(named.toDF("a", "feature_a", "df_a")), "a").join(F.broadcast(named.toDF("b", "feature_b", "df_b")), "b")
    return out.select(
        "feature_a", "feature_b", "support",
        (F.col("support") * F.lit(m) / (F.col("df_a") * F.col("df_b"))).alias("lift"),
    )


def approx_feature_frequency(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """DFS8 keys present in at least ``min_share`` of current molecules, with support.

    Support is counted with map-side combining, whose state is one counter per
    distinct key per task; the counts are exact, which meets any error bound.
    """
    long = dfs8_long(spark, folder)
    n = _molecule_count(spark, folder)
    support = long.groupBy("feature").agg(F.count("*").alias("molecules_estimate"))
    return support.withColumn("n_mol", F.lit(n)).where(
        F.col("molecules_estimate") >= F.lit(min_share) * F.col("n_mol")
    ).select("feature", "molecules_estimate")


def approx_distinct_features(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimates of each open vocabulary (keys, or circular identifiers), with a relative error of about ``rsd``."""
    df = with_descriptors(current_molecules(spark, folder), [ECFC4, DFS8, ECFC6, CATS2D])
    long = df.select(F.inline(F.expr(
        "concat(transform(map_keys(ECFC4), k -> named_struct('descriptor', 'ECFC4', 'k', k)), "
        "transform(map_keys(DFS8), k -> named_struct('descriptor', 'DFS8', 'k', k)), "
        "transform(map_keys(ECFC6), k -> named_struct('descriptor', 'ECFC6', 'k', k)), "
        "transform(map_keys(CATS2D), k -> named_struct('descriptor', 'CATS2D', 'k', k)))"
    )))
    # A sketch is one binary value here; `approx_count_distinct` would carry thousands of columns for this error.
    sketch = F.hll_sketch_agg("k", min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21))
    return long.groupBy("descriptor").agg(F.hll_sketch_estimate(sketch).alias("distinct_estimate"))


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    df = current_molecules(spark, folder).select(F.size("mol.atoms").alias("n"))
    q = df.agg(F.percentile_approx("n", [0.5, 0.9, 0.99], 10000).alias("v"))
    return q.select(F.inline(F.arrays_zip(F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)).alias("q"), F.col("v").alias("value")))) \
        .select(F.col("q").cast("double"), F.col("value").cast("int"))


def sample_molecules(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each current readable molecule kept with probability ``fraction``.

    The draw is a hash of (seed, mol_id), so a rerun with the same seed returns the
    same sample regardless of partitioning or task retries.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("mol_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = latest_compounds(read_compounds(spark, folder).where(u < fraction).select("mol_id", "batch_id", "loaded_at", "name", "mol_file"))
    df = keep_where(with_molecule(spread(drawn)), F.col("mol").isNotNull())
    return with_descriptors(df, [DFS8]).select("mol_id", "name", "DFS8")
