"""Molecule tables: readability, atoms, bonds, labels, summaries and simple searches.

Per-delivery queries work on distinct (mol_id, batch_id) rows; registry-wide
statistics work on current molecules (the latest delivery of each compound).
Both reductions shuffle once with map-side combining; afterwards rows are spread
round-robin so the per-molecule graph work is balanced over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molspark.functions.sql import bind, count_entries, keep_where
from molspark.operators.descriptors import V, pharmacophore_types_expr, with_view
from molspark.operators.graph import bfs_levels, with_molecule, with_reason
from molspark.sources.tables import distinct_deliveries, latest_compounds, read_compounds, spread


def deliveries_with_molecule(spark: SparkSession, folder: str, *extra: str,
                             num_partitions: int | None = None) -> DataFrame:
    """Distinct (mol_id, batch_id) deliveries with ``mol`` and ``mol_reason``."""
    cols = ["mol_id", "batch_id", *extra, "mol_file"]
    rows = distinct_deliveries(read_compounds(spark, folder).select(*dict.fromkeys(cols)))
    return with_molecule(spread(rows, num_partitions))


def readable_deliveries(spark: SparkSession, folder: str, *extra: str,
                        num_partitions: int | None = None) -> DataFrame:
    df = deliveries_with_molecule(spark, folder, *extra, num_partitions=num_partitions)
    return keep_where(df, F.col("mol").isNotNull())


def current_molecules(spark: SparkSession, folder: str, *extra: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Current readable molecules: latest delivery of each mol_id, kept when readable."""
    cols = ["mol_id", "batch_id", "loaded_at", *extra, "mol_file"]
    rows = latest_compounds(read_compounds(spark, folder).select(*dict.fromkeys(cols)))
    df = with_molecule(spread(rows, num_partitions))
    return keep_where(df, F.col("mol").isNotNull())


def molfile_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Readability of each distinct delivery, with the first problem found."""
    rows = distinct_deliveries(read_compounds(spark, folder).select("mol_id", "batch_id", "mol_file"))
    checked = with_reason(spread(rows))
    return checked.select(
        "mol_id", "batch_id",
        F.col("mol_reason").isNull().alias("readable"),
        F.col("mol_reason").alias("reason"),
    )


def split_quarantine(compounds: DataFrame, readable_path: str, quarantine_path: str,
                     overwrite: bool = False) -> None:
    """Write readable deliveries to one Parquet output and unreadable ones, with their
    reason, to a quarantine output.  Every input column is kept in both."""
    checked = with_reason(distinct_deliveries(compounds)).cache()
    mode = "overwrite" if overwrite else "errorifexists"
    try:
        checked.where(F.col("mol_reason").isNull()).drop("mol_reason").write.mode(mode).parquet(readable_path)
        checked.where(F.col("mol_reason").isNotNull()).write.mode(mode).parquet(quarantine_path)
    finally:
        checked.unpersist()


def molecule_atoms(spark: SparkSession, folder: str) -> DataFrame:
    df = readable_deliveries(spark, folder)
    return df.select("mol_id", "batch_id", F.inline("mol.atoms"))


def molecule_bonds(spark: SparkSession, folder: str) -> DataFrame:
    df = readable_deliveries(spark, folder)
    return df.select("mol_id", "batch_id", F.inline("mol.bonds"))


def atom_labels(spark: SparkSession, folder: str) -> DataFrame:
    df = with_view(readable_deliveries(spark, folder))
    labels = F.expr(
        f"transform({V}.el, (x, i) -> named_struct('idx', i + 1, 'element_label', x, "
        f"'invariant_label', {V}.inv[i]))"
    )
    return df.select("mol_id", "batch_id", F.inline(labels))


def _formula(ent: str, hydrogens: str) -> str:
    """Hill formula from counted elements ``ent`` (sorted by symbol) and a hydrogen total."""
    fmt = "concat(e.k, IF(e.c = 1, '', cast(e.c AS string)))"
    with_c = (
        f"concat(array_join(transform(filter({ent}, e -> e.k = 'C'), e -> {fmt}), ''), "
        f"IF({hydrogens} = 0, '', concat('H', IF({hydrogens} = 1, '', cast({hydrogens} AS string)))), "
        f"array_join(transform(filter({ent}, e -> e.k <> 'C'), e -> {fmt}), ''))"
    )
    without_c = (
        f"array_join(transform(array_sort(concat({ent}, IF({hydrogens} = 0, array(), "
        f"array(named_struct('k', 'H', 'c', {hydrogens}))))), e -> {fmt}), '')"
    )
    return f"CASE WHEN exists({ent}, e -> e.k = 'C') THEN {with_c} ELSE {without_c} END"


def molecule_summary(spark: SparkSession, folder: str) -> DataFrame:
    df = with_view(readable_deliveries(spark, folder))
    comps = f"{bfs_levels(f'{V}.n', f'{V}.adj')}.comp"
    hydrogens = (
        f"aggregate({V}.h, 0, (a, x) -> a + x) + size(filter({V}.el, x -> x = 'H'))"
    )
    ent = f"filter({count_entries(f'{V}.el')}, e -> e.k <> 'H')"
    formula = bind(ent, "ent_", bind(hydrogens, "hyd_", _formula("ent_", "hyd_")))
    out = df.select(
        "mol_id", "batch_id",
        F.size("mol.atoms").alias("heavy_atoms"),
        F.size("mol.bonds").alias("bonds"),
        F.expr(f"IF({V}.n = 0, 0, size(array_distinct({comps})))").alias("fragments"),
        F.expr("aggregate(mol.atoms, 0, (a, x) -> a + x.charge)").alias("net_charge"),
        F.expr(f"aggregate({V}.h, 0, (a, x) -> a + x)").alias("hydrogens"),
        F.expr(f"IF({V}.n = 0, '', {formula})").alias("formula"),
    )
    return out.select(
        "mol_id", "batch_id", "heavy_atoms", "bonds", "fragments",
        (F.col("bonds") - F.col("heavy_atoms") + F.col("fragments")).alias("rings"),
        "net_charge", "hydrogens", "formula",
    )


def element_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per element: current readable molecules containing it and its total atom count.

    Counted within each molecule first, so the shuffle carries one row per
    (molecule, element) and is combined map-side.
    """
    df = with_view(current_molecules(spark, folder))
    per_mol = F.expr(
        f"concat(filter({count_entries(f'{V}.el')}, e -> e.k <> 'H'), "
        f"filter(array(named_struct('k', 'H', 'c', aggregate({V}.h, 0, (a, x) -> a + x) "
        f"+ size(filter({V}.el, x -> x = 'H')))), e -> e.c > 0))"
    )
    counts = df.select(F.inline(per_mol))
    return counts.groupBy(F.col("k").alias("element")).agg(
        F.count("*").alias("molecules"), F.sum(F.col("c").cast("long")).alias("atoms")
    )


def pharmacophore_atoms(spark: SparkSession, folder: str) -> DataFrame:
    df = with_view(readable_deliveries(spark, folder))
    types = pharmacophore_types_expr()
    per_mol = F.expr(f"filter({count_entries(f'flatten({types})')}, e -> e.c > 0)")
    return df.select("mol_id", "batch_id", F.inline(per_mol)).select(
        "mol_id", "batch_id", F.col("k").alias("ptype"), F.col("c").alias("atoms")
    )


def amide_matches_expr() -> str:
    """Distinct (C, O, N) triples: C=O and C-N bonds of types 2 and 1, neither aromatic."""
    return (
        f"aggregate(transform({V}.el, (x, i) -> IF(x = 'C', "
        f"cast(size(filter({V}.adj[i], e -> e.t = 2 AND e.sym <> ':' AND {V}.el[e.nb - 1] = 'O')) AS bigint) * "
        f"size(filter({V}.adj[i], e -> e.t = 1 AND e.sym <> ':' AND {V}.el[e.nb - 1] = 'N')), 0L)), "
        "0L, (a, x) -> a + x)"
    )


def substructure_search(spark: SparkSession, folder: str) -> DataFrame:
    """Readable deliveries containing an amide group, with the number of matches."""
    df = with_view(readable_deliveries(spark, folder))
    out = df.select("mol_id", "batch_id", F.expr(amide_matches_expr()).alias("matches"))
    return keep_where(out, F.col("matches") > 0)


def repartition_molecules(spark: SparkSession, folder: str, num_partitions: int = 200) -> DataFrame:
    """The delivered rows, all of them and unchanged, spread evenly over partitions for costly work on each row."""
    return spread(read_compounds(spark, folder), num_partitions)
