"""Registry queries against reference SQL in DuckDB, and the batch job's contract."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from molspark.functions.components import connected_components
from molspark.plans import  molecules, registry, vocabulary
from molspark.plans.molecules import repartition_molecules

TABLES = ("compounds", "activities", "targets")


def duck(data_dir, sf, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{sf}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(rows):
    def v(x):
        if isinstance(x, float):
            return round(x, 6)
        if hasattr(x, "replace") and hasattr(x, "tzinfo") and x is not None and x.tzinfo is not None:
            return x.replace(tzinfo=None)
        return x
    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,func,sql,cols", [
    ("exact_duplicate_rows", registry.exact_duplicate_rows, registry.EXACT_DUPLICATE_ROWS_SQL, None),
    ("compound_history", registry.compound_history, registry.COMPOUND_HISTORY_SQL, None),
    ("latest_compounds", registry.latest_compounds_query, registry.LATEST_COMPOUNDS_SQL,
     ["mol_id", "batch_id", "loaded_at", "name"]),
])
def test_against_reference_sql(spark, data_dir, sf, name, func, sql, cols):
    folder = f"{data_dir}/{sf}" if sf != "odd" else f"{data_dir}/odd"
    ours = func(spark, folder)
    if cols:
        ours = ours.select(*cols)
        sql = f"SELECT {', '.join(cols)} FROM ({sql})"
    got = norm(ours.collect())
    want = norm(duck(data_dir, sf if sf != "odd" else "odd", sql))
    assert got == want


def test_quarantine_counts(spark, data_dir):
    q = molecules.molfile_quarantine(spark, f"{data_dir}/sf0.001")
    n_distinct = spark.read.parquet(f"{data_dir}/sf0.001/compounds.parquet").select("mol_id", "batch_id").distinct().count()
    assert q.count() == n_distinct
    assert q.where(~F.col("readable") & F.col("reason").isNull()).count() == 0
    assert q.where(F.col("readable") & F.col("reason").isNotNull()).count() == 0


def test_top_paths_ranking(spark, data_dir):
    rows = vocabulary.top_paths(spark, f"{data_dir}/sf0.001").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.molecules, r.feature.encode()) for r in rows]
    assert keys == sorted(keys)


def test_dense_dictionary(spark, data_dir):
    d = vocabulary.feature_dictionary(spark, f"{data_dir}/sf0.001").orderBy("col_index").collect()
    assert [r.col_index for r in d] == list(range(len(d)))
    keys = [(-r.molecules, r.feature.encode()) for r in d]
    assert keys == sorted(keys)


def write_table(spark, path, texts):
    df = spark.createDataFrame([(i, t, f"m{i}") for i, t in enumerate(texts)], "mol_id bigint, mol_file array<string>, `a.b` string")
    df.write.parquet(path)


def test_repartition_balances_rows(spark, data_dir):
    from molspark.sources.tables import read_compounds, spread
    df = spread(read_compounds(spark, f"{data_dir}/sf0.01"), 7)
    sizes = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) == 7
    mean = sum(r["count"] for r in sizes) / 7
    assert all(abs(r["count"] - mean) <= 0.1 * mean for r in sizes)


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1000, 1300)]
    star = [(5, i) for i in range(2000, 2100)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (2050, 5)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 1000 for i in range(1000, 1301)}, 5: 5, **{i: 5 for i in range(2000, 2100)}}


def test_repartitioned_rows_are_spread_evenly(spark, data_dir):
    out = repartition_molecules(spark, f"{data_dir}/sf0.01", 10)
    sizes = [row["count"] for row in out.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 1.1 * sum(sizes) / 10
