"""Long-form descriptor tables and descriptor quality reports.

Descriptors are computed inside each row (see ``molspark.operators.descriptors``)
and only then exploded, so no query here shuffles per-feature rows except where
it aggregates across molecules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molspark.functions.sql import barrier, count_entries
from molspark.functions.store import stored
from molspark.operators.descriptors import (
    DAYLIGHT_INVARIANT_RING,
    ELEMENT_SYMBOL,
    SEMISPARSE,
    SPARSE,
    Descriptor,
    cycles_expr,
    neighbour_patterns_expr,
    ring_patterns_expr,
    with_descriptors,
    with_view,
)
from molspark.operators.graph import with_molecule
from molspark.plans.molecules import current_molecules, readable_deliveries
from molspark.sources.tables import read_compounds, spread, substructure_keys, table

DFS8 = Descriptor("DFS8", "DFS", ELEMENT_SYMBOL, 8, "counts")
DFS8_STRINGS = Descriptor("DFS8", "DFS", ELEMENT_SYMBOL, 8, "strings")
ECFC4 = Descriptor("ECFC4", "ECFC", DAYLIGHT_INVARIANT_RING, 2, "counts")
ECFC6 = Descriptor("ECFC6", "ECFC", ELEMENT_SYMBOL, 3, "counts")
ECFP4 = Descriptor("ECFP4", "ECFP", DAYLIGHT_INVARIANT_RING, 2, "strings")
CATS2D = Descriptor("CATS2D", "CATS2D", ELEMENT_SYMBOL, 9, "values")
SHED = Descriptor("SHED", "SHED", ELEMENT_SYMBOL, None, "values")
PUBCHEM = Descriptor("PubChem", "PUBCHEM", None, None, "bits")


def _explode_map(df: DataFrame, col: str, key: str, value: str) -> DataFrame:
    return df.select("mol_id", "batch_id", F.explode(col).alias(key, value))


def dfs8_counts(spark: SparkSession, folder: str) -> DataFrame:
    df = with_descriptors(readable_deliveries(spark, folder), [DFS8])
    return _explode_map(df, "DFS8", "feature", "count")


def dfs8_strings(spark: SparkSession, folder: str) -> DataFrame:
    df = with_descriptors(readable_deliveries(spark, folder), [DFS8_STRINGS])
    return df.select("mol_id", "batch_id", F.col("DFS8").alias("features"))


def _circular_counts(spark: SparkSession, folder: str, d: Descriptor) -> DataFrame:
    df = with_descriptors(readable_deliveries(spark, folder), [d])
    return df.select(
        "mol_id", "batch_id",
        F.size(d.name).cast("long").alias("features"),
        F.expr(f"cast(aggregate(map_values({d.name}), 0D, (a, x) -> a + x) AS bigint)").alias("occurrences"),
    )


def ecfc4_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _circular_counts(spark, folder, ECFC4)


def ecfc6_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _circular_counts(spark, folder, ECFC6)


def ecfp_features(spark: SparkSession, folder: str) -> DataFrame:
    df = with_descriptors(readable_deliveries(spark, folder), [ECFP4])
    return df.select("mol_id", "batch_id", F.explode("ECFP4").alias("feature"))


def cats2d_counts(spark: SparkSession, folder: str) -> DataFrame:
    df = with_descriptors(readable_deliveries(spark, folder), [CATS2D])
    return _explode_map(df, "CATS2D", "feature", "value")


def shed_entropies(spark: SparkSession, folder: str) -> DataFrame:
    df = with_descriptors(readable_deliveries(spark, folder), [SHED])
    return _explode_map(df, "SHED", "feature", "value")


def pubchem_bits(spark: SparkSession, folder: str) -> DataFrame:
    keys = substructure_keys(spark, folder)
    df = with_descriptors(readable_deliveries(spark, folder), [PUBCHEM], keys=keys)
    return df.select("mol_id", "batch_id", F.explode("PubChem").alias("bit"))


def pubchem_bit_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Current readable molecules setting each key bit; every bit of the table appears."""
    keys = substructure_keys(spark, folder)
    mols = with_descriptors(current_molecules(spark, folder), [PUBCHEM], keys=keys)
    # Each molecule also counts once without a bit, so that all are described and counted in one pass.
    found = mols.select(F.explode(F.concat(F.array(F.lit(None).cast("int")), "PubChem")).alias("bit"))
    per_bit = stored(found.groupBy("bit").agg(F.count("*").alias("molecules")))
    everything = per_bit.where("bit IS NULL").first()
    n = everything.molecules if everything else 0
    # the key table was size-checked when it was read, so it may be broadcast
    bits = F.broadcast(table(spark, folder, "substructure_keys").select("bit"))
    out = bits.join(per_bit, "bit", "left").withColumn("n", F.lit(n))
    return out.select(
        "bit",
        F.coalesce("molecules", F.lit(0)).cast("long").alias("molecules"),
        F.when(F.col("n") > 0, F.coalesce("molecules", F.lit(0)) / F.col("n")).otherwise(F.lit(0.0)).alias("share"),
    )


def ring_patterns(spark: SparkSession, folder: str, max_size: int = 10) -> DataFrame:
    """Rings of each molecule as strings that tell their atoms, bonds and substituents, with the number of rings alike."""
    df = with_view(readable_deliveries(spark, folder))
    df = barrier(df.withColumn("cycles", F.expr(cycles_expr(max_size))))
    found = f"transform({ring_patterns_expr('cycles')}, (p, i) -> named_struct('pattern', p, 'size', size(cycles[i])))"
    rings = barrier(df.select("mol_id", "batch_id", F.expr(count_entries(found)).alias("rings")))
    return rings.select("mol_id", "batch_id", F.inline("rings")).select("mol_id", "batch_id", "k.pattern", "k.size", F.col("c").alias("rings"))


def neighbour_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Atoms of each molecule that have given neighbours, for every choice of one to four of them."""
    df = with_view(readable_deliveries(spark, folder))
    counts = barrier(df.select("mol_id", "batch_id", F.expr(count_entries(neighbour_patterns_expr())).alias("found")))
    return counts.select("mol_id", "batch_id", F.inline("found")).select("mol_id", "batch_id", F.col("k").alias("pattern"), F.col("c").alias("atoms"))


def spec_descriptors(specs: DataFrame) -> tuple[list[Descriptor], list[tuple[str, str]]]:
    """Valid descriptor definitions of a spec table in spec_id order, and rejected ones
    with their reasons.  A name used by more than one spec rejects all of them."""
    rows = specs.orderBy("spec_id").collect()
    names = [r["name"] for r in rows]
    valid, rejected = [], []
    for r in rows:
        d = Descriptor(
            r["name"], r["algorithm"], r["atom_label"],
            None if r["depth"] is None else int(r["depth"]), r["encoding"],
            None if r["max_atoms"] is None else int(r["max_atoms"]),
        )
        problem = d.problem()
        if problem is None and names.count(d.name) > 1:
            problem = f"name {d.name!r} is used more than once"
        if problem:
            rejected.append((d.name, problem))
        else:
            valid.append(d)
    return valid, rejected


def descriptor_limits(spark: SparkSession, folder: str, spec_name: str = "DFS8_SMALL") -> DataFrame:
    """Heavy-atom limit of one spec: its DFS map is complete within the limit, NULL beyond."""
    specs = table(spark, folder, "descriptor_specs").where(F.col("name") == spec_name)
    valid, rejected = spec_descriptors(specs)
    if not valid:
        raise ValueError(f"no valid descriptor spec named {spec_name!r}: {rejected}")
    d = valid[0]
    df = with_descriptors(readable_deliveries(spark, folder), [d])
    heavy = F.size("mol.atoms")
    within = heavy <= F.lit(d.max_atoms) if d.max_atoms is not None else F.lit(True)
    return df.select(
        "mol_id", "batch_id",
        heavy.alias("heavy_atoms"),
        within.alias("within_limit"),
        F.when(within, F.size(d.name).cast("long")).alias("features"),
        F.when(within, F.expr(f"cast(aggregate(map_values({d.name}), 0D, (a, x) -> a + x) AS bigint)")).alias("occurrences"),
    )


def _long_entries() -> F.Column:
    def entries(name: str) -> str:
        return (f"transform(map_entries(coalesce({name}, map())), e -> named_struct('descriptor', '{name}', "
                "'feature', e.key, 'value', e.value))")

    bits = ("transform(coalesce(PubChem, array()), b -> named_struct('descriptor', 'PubChem', "
            "'feature', cast(b AS string), 'value', 1.0D))")
    return F.expr(
        f"concat({entries('ECFC4')}, {entries('DFS8')}, {entries('ECFC6')}, {bits}, "
        f"{entries('CATS2D')}, {entries('SHED')})"
    )


def descriptor_long_table(spark: SparkSession, folder: str) -> DataFrame:
    """All six descriptors of current readable molecules as (descriptor, mol_id, feature, value)."""
    keys = substructure_keys(spark, folder)
    df = with_descriptors(current_molecules(spark, folder), SPARSE + SEMISPARSE, keys=keys)
    return df.select("mol_id", F.inline(_long_entries())).select("descriptor", "mol_id", "feature", "value")


def write_long_table(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write the long descriptor table as Parquet partitioned by descriptor."""
    df.write.mode("overwrite" if overwrite else "errorifexists").partitionBy("descriptor").parquet(path)


def descriptor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Null, empty and mean entry counts of every descriptor over all compounds rows."""
    keys = substructure_keys(spark, folder)
    rows = spread(read_compounds(spark, folder).select("mol_file"))
    df = with_descriptors(with_molecule(rows, reason_col=None), SPARSE + SEMISPARSE, keys=keys)
    names = [d.name for d in SPARSE + SEMISPARSE]
    aggs = []
    for n in names:
        aggs += [
            F.count(F.lit(1)).alias(f"{n}__rows"),
            F.sum(F.col(n).isNull().cast("long")).alias(f"{n}__null"),
            F.sum((F.col(n).isNotNull() & (F.size(n) == 0)).cast("long")).alias(f"{n}__empty"),
            F.avg(F.when(F.col(n).isNotNull(), F.size(n))).alias(f"{n}__mean"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__rows`, `{n}__null`, `{n}__empty`, `{n}__mean`" for n in names)
    return wide.select(F.expr(f"stack({len(names)}, {stack}) AS (descriptor, rows, null_rows, empty_rows, mean_entries)"))
