"""Registry audits: current rows, structure history, repeats, sources and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from molspark.functions.store import stored
from molspark.operators.descriptors import with_descriptors
from molspark.operators.graph import with_molecule, with_reason
from molspark.plans.descriptor_tables import DFS8
from molspark.plans.molecules import current_molecules
from molspark.sources.tables import distinct_deliveries, latest_compounds, read_compounds, spread


def latest_compounds_query(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of each compound, all columns as stored."""
    return latest_compounds(read_compounds(spark, folder))


def _first_text_key() -> F.Column:
    """Exact identity of the first molfile: NULL array, empty array and NULL element are one."""
    first = F.get(F.col("mol_file"), 0)
    return F.when(first.isNull(), F.lit("none")).otherwise(F.concat(F.lit("t:"), F.sha2(first, 256)))


def compound_versions(compounds: DataFrame) -> DataFrame:
    """Every structure version of each compound with its validity interval.

    Only narrow columns (ids, times and a SHA-256 of the first molfile) are
    shuffled; the window per mol_id orders the compound's few deliveries.
    """
    rows = distinct_deliveries(
        compounds.select("mol_id", "batch_id", "loaded_at", _first_text_key().alias("text_key"))
    )
    by_time = Window.partitionBy("mol_id").orderBy("loaded_at", "batch_id")
    starts = rows.withColumn("prev", F.lag("text_key").over(by_time)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("text_key"))
    )
    ordered = Window.partitionBy("mol_id").orderBy("loaded_at", "batch_id")
    out = starts.select(
        "mol_id",
        F.row_number().over(ordered).cast("int").alias("version"),
        "batch_id",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(ordered).alias("valid_to"),
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


def compound_history(spark: SparkSession, folder: str) -> DataFrame:
    return compound_versions(read_compounds(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of rows delivered more than once, identical in every column.

    Rows are grouped on their ids plus a hash of the full row, so only narrow keys
    are shuffled; the map-side combine collapses repeats before the exchange.
    """
    c = read_compounds(spark, folder)
    full = F.xxhash64(*[F.col(x) for x in c.columns])
    grouped = c.groupBy("mol_id", "batch_id", full.alias("row_hash")).agg(
        F.first("loaded_at").alias("loaded_at"), F.count("*").alias("copies")
    )
    return grouped.where(F.col("copies") >= 2).select("mol_id", "batch_id", "loaded_at", "copies")


def source_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: volume, repeats, redeliveries, late rows and unreadable structures.

    The readability check runs before the reduction, so the shuffle carries a flag
    instead of the molfile text.
    """
    c = read_compounds(spark, folder)
    checked = with_reason(spread(c.select("mol_id", "batch_id", "source_id", "registered_at", "loaded_at", "mol_file")))
    per_row = checked.groupBy("source_id", "mol_id", "batch_id").agg(
        F.count("*").alias("n"),
        F.first(F.col("mol_reason").isNotNull()).alias("unreadable"),
        F.first(
            F.col("registered_at").isNotNull()
            & (F.col("loaded_at") > F.col("registered_at") + F.expr("INTERVAL 30 DAYS"))
        ).alias("late"),
    )
    per_mol = per_row.groupBy("source_id", "mol_id").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.col("unreadable").cast("long")).alias("unreadable"),
        F.sum(F.col("late").cast("long")).alias("late"),
    )
    return per_mol.groupBy("source_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count("*").alias("molecules"),
        F.sum((F.col("distinct_rows") > 1).cast("long")).alias("redelivered"),
        F.sum("unreadable").alias("unreadable"),
        F.sum("late").alias("late"),
    )


def descriptor_diff(spark: SparkSession, folder: str) -> DataFrame:
    """DFS8 changes between the first and the current structure of redelivered compounds."""
    compounds = read_compounds(spark, folder)
    versions = compound_versions(compounds)
    last = versions.groupBy("mol_id").agg(F.max("version").alias("last"))
    ends = versions.join(last, "mol_id").where(
        (F.col("last") >= 2) & ((F.col("version") == 1) | (F.col("version") == F.col("last")))
    ).select("mol_id", "batch_id", (F.col("version") == 1).alias("is_first"))
    rows = distinct_deliveries(compounds.select("mol_id", "batch_id", "mol_file"))
    needed = rows.join(ends, ["mol_id", "batch_id"])
    featurized = with_descriptors(with_molecule(spread(needed)), [DFS8])
    pair = featurized.groupBy("mol_id").agg(
        F.max_by(F.struct(F.col("mol").isNotNull().alias("ok"), F.col("DFS8").alias("m")), F.col("is_first")).alias("f"),
        F.min_by(F.struct(F.col("mol").isNotNull().alias("ok"), F.col("DFS8").alias("m")), F.col("is_first")).alias("l"),
    )
    both = F.col("f.ok") & F.col("l.ok")
    return pair.select(
        "mol_id",
        F.col("f.ok").alias("first_readable"),
        F.col("l.ok").alias("last_readable"),
        F.when(both, F.size(F.array_except(F.map_keys("l.m"), F.map_keys("f.m"))).cast("long")).alias("added"),
        F.when(both, F.size(F.array_except(F.map_keys("f.m"), F.map_keys("l.m"))).cast("long")).alias("removed"),
        F.when(both, F.expr("cast(size(filter(map_keys(f.m), k -> l.m[k] IS NOT NULL AND l.m[k] <> f.m[k])) AS bigint)")).alias("changed"),
    )


def _groups(keyed: DataFrame, key: str, *extra: str) -> DataFrame:
    """Attach the smallest mol_id and the size of each group. Groups are combined before the shuffle; rows are narrow, and
    adaptive execution splits a group that holds a large share of them."""
    groups = keyed.groupBy(key).agg(F.min("mol_id").alias("group_id"), F.count("*").alias("group_size"))
    return keyed.join(groups, key).select("mol_id", *extra, "group_id", "group_size")


# Reference SQL (DuckDB dialect) over the registry tables registered as views.
LATEST_COMPOUNDS_SQL = """
SELECT mol_id, mol_file, name, source_id, batch_id, registered_at, loaded_at, amount_mg, props, vendor_ref
FROM (
  SELECT *, row_number() OVER (PARTITION BY mol_id ORDER BY loaded_at DESC, batch_id DESC) AS rn
  FROM compounds
) WHERE rn = 1
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT mol_id, batch_id, any_value(loaded_at) AS loaded_at, count(*) AS copies
FROM compounds
GROUP BY mol_id, mol_file, name, source_id, batch_id, registered_at, loaded_at, amount_mg, props, vendor_ref
HAVING count(*) >= 2
"""

COMPOUND_HISTORY_SQL = """
WITH d AS (
  SELECT DISTINCT mol_id, batch_id, loaded_at,
         CASE WHEN mol_file IS NULL OR len(mol_file) = 0 OR mol_file[1] IS NULL THEN 'none'
              ELSE 't:' || sha256(mol_file[1]) END AS k
  FROM compounds
), s AS (
  SELECT *, lag(k) OVER (PARTITION BY mol_id ORDER BY loaded_at, batch_id) AS prev FROM d
), v AS (
  SELECT mol_id, batch_id, loaded_at FROM s WHERE prev IS NULL OR prev <> k
)
SELECT mol_id,
       CAST(row_number() OVER (PARTITION BY mol_id ORDER BY loaded_at, batch_id) AS INTEGER) AS version,
       batch_id, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY mol_id ORDER BY loaded_at, batch_id) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY mol_id ORDER BY loaded_at, batch_id) IS NULL AS is_current
FROM v
"""
