"""Reading the registry tables and reducing raw deliveries.

A registry folder holds one Parquet file per table (``compounds.parquet``,
``activities.parquet``, ...).  Deliveries repeat: rows equal in
(mol_id, batch_id) are exact copies, and a compound may be delivered again in a
later batch.  The reductions here are aggregations with map-side partial
aggregation, so a heavily repeated key is collapsed before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPOUND_COLUMNS = (
    "mol_id", "mol_file", "name", "source_id", "batch_id", "registered_at",
    "loaded_at", "amount_mg", "props", "vendor_ref",
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One registry table by name, e.g. ``table(spark, folder, "compounds")``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Round-robin rows over ``num_partitions`` before per-row heavy work.

    Row counts end up balanced whatever the key distribution, and an explicit
    partition count is kept as given by adaptive execution.
    """
    n = num_partitions or default_partitions(df.sparkSession)
    return df.repartition(n)


def distinct_deliveries(compounds: DataFrame) -> DataFrame:
    """One row per (mol_id, batch_id): exact repeats of a delivered row count once."""
    others = [c for c in compounds.columns if c not in ("mol_id", "batch_id")]
    return (
        compounds.groupBy("mol_id", "batch_id")
        .agg(*[F.first(c).alias(c) for c in others])
        .select(*compounds.columns)
    )


def latest_compounds(compounds: DataFrame) -> DataFrame:
    """The current row of each compound: latest ``loaded_at``, then larger ``batch_id``.

    A later delivery wins even when its molfile is unreadable.  Implemented as a
    ``max_by`` aggregate, which combines rows map-side before the shuffle.
    """
    cols = [c for c in compounds.columns if c != "mol_id"]
    latest = F.max_by(F.struct(*cols), F.struct("loaded_at", "batch_id"))
    return (
        compounds.groupBy("mol_id")
        .agg(latest.alias("__row"))
        .select("mol_id", *[F.col(f"__row.{c}").alias(c) for c in cols])
        .select(*compounds.columns)
    )


def read_compounds(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "compounds")


def substructure_keys(spark: SparkSession, folder: str, limit: int = 100_000) -> list[tuple]:
    """The key table as (bit, kind, token, min_count) rows.

    The table is embedded in the plan as a literal, so its size is checked first.
    """
    keys = table(spark, folder, "substructure_keys")
    n = keys.count()
    if n > limit:
        raise ValueError(f"substructure key table has {n} rows; at most {limit} are supported")
    return [(r.bit, r.kind, r.token, r.min_count)
            for r in keys.select("bit", "kind", "token", "min_count").collect()]
