"""Descriptor values on hand-checked molecules, invariances, and a brute-force path check."""

import math

import pytest
from bruteforce import dfs_counts
from molfiles import GOLDEN, molfile
from pyspark.sql import functions as F

from molspark.operators.descriptors import SEMISPARSE, SPARSE, Descriptor, canonical_key, reverse_path_token, with_descriptors
from molspark.operators.graph import with_molecule
from molspark.plans import descriptor_tables

KEYS = [(0, "element", "H", 4), (1, "element", "C", 2), (2, "ring_size", "6", 1), (3, "bond_pair", "H-O", 1),
        (4, "path", "O-C-C", 1), (5, "path", "C=O", 1), (6, "bond_pair", "C-C", 3), (7, "unknown", "C", 0)]


def featurize(spark, texts, descriptors=SPARSE + SEMISPARSE):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, mol_file array<string>")
    out = with_descriptors(with_molecule(df), descriptors, keys=KEYS)
    return {r.id: r for r in out.collect()}


def summary(m):
    return None if m is None else (len(m), sum(m.values()))


EXPECTED = {
    # distinct keys and sum of counts: DFS8, ECFC4, ECFC6
    "methane": ((1, 1), (1, 1), (1, 1)),
    "ethanol": ((5, 6), (6, 6), (5, 6)),
    "acetic_acid": ((8, 10), (8, 8), (6, 8)),
    "cyclopropane": ((3, 9), (3, 7), (3, 7)),
    "benzene": ((6, 36), (3, 18), (4, 19)),
    "butyramide": ((15, 21), (14, 15), (11, 15)),
    "glycine_zwitterion": ((13, 15), (11, 11), (9, 11)),
    "sodium_chloride": ((2, 2), (2, 2), (2, 2)),
    "decane": ((9, 54), (8, 28), (7, 34)),
}


def test_golden_counts(spark):
    names = sorted(EXPECTED)
    rows = featurize(spark, [[molfile(*GOLDEN[n])] for n in names])
    for i, n in enumerate(names):
        r = rows[i]
        assert (summary(r.DFS8), summary(r.ECFC4), summary(r.ECFC6)) == EXPECTED[n], n


def test_golden_maps(spark):
    names = ["ethanol", "acetic_acid", "benzene", "glycine_zwitterion", "sodium_chloride", "methane", "decane", "butyramide"]
    rows = {n: r for n, r in zip(names, featurize(spark, [[molfile(*GOLDEN[n])] for n in names]).values())}
    assert rows["ethanol"].DFS8 == {"C": 2, "O": 1, "C-C": 1, "C-O": 1, "C-C-O": 1}
    assert rows["acetic_acid"].DFS8 == {"C": 2, "O": 2, "C-C": 1, "C-O": 1, "C=O": 1, "C-C-O": 1, "C-C=O": 1, "O-C=O": 1}
    assert rows["ethanol"].CATS2D == {"AA-0": 1, "AD-0": 1, "DD-0": 1, "LL-0": 1, "AL-2": 1, "DL-2": 1}
    assert rows["benzene"].CATS2D == {"LL-0": 6, "LL-1": 6, "LL-2": 6, "LL-3": 3}
    assert rows["glycine_zwitterion"].CATS2D == {"AA-0": 2, "AA-2": 1, "AN-0": 1, "AN-2": 1, "AP-3": 2,
                                                 "NN-0": 1, "NP-3": 1, "PP-0": 1}
    assert rows["sodium_chloride"].CATS2D == {"LL-0": 1, "LN-0": 1, "NN-0": 1, "PP-0": 1}
    assert rows["methane"].CATS2D == {} and rows["methane"].SHED == {}
    assert rows["decane"].CATS2D == {f"LL-{d}": 10 - d for d in range(10)}
    assert rows["benzene"].SHED["LL"] == pytest.approx(1.521928, rel=1e-6)
    shed = rows["butyramide"].SHED
    assert shed["LL"] == pytest.approx(0.918296, rel=1e-6)
    for k in ("AL", "DL", "LP"):
        assert shed[k] == pytest.approx(1.584963, rel=1e-6)


def test_substructure_keys(spark):
    rows = featurize(spark, [[molfile(*GOLDEN["ethanol"])], [molfile(*GOLDEN["benzene"])], [molfile(*GOLDEN["acetic_acid"])]])
    # ethanol: 6 H, 2 C, one O-H, path C-C-O; benzene: one six-ring, six C-C bonds; acetic acid: 4 H, C=O
    assert rows[0].PubChem == [0, 1, 3, 4]
    assert rows[1].PubChem == [0, 1, 2, 6]
    assert rows[2].PubChem == [0, 1, 3, 4, 5]


def test_kekule_and_aromatic_benzene_agree(spark):
    rows = featurize(spark, [[molfile(*GOLDEN["benzene"])], [molfile(*GOLDEN["benzene_kekule"])]])
    for d in ("DFS8", "ECFC4", "ECFC6", "CATS2D", "SHED", "PubChem"):
        assert rows[0][d] == rows[1][d], d


def test_renumbering_changes_nothing(spark):
    a = molfile(["C", "C", "C", "C", "O", "N"], [(1, 2, 1), (2, 3, 1), (3, 4, 1), (4, 5, 2), (4, 6, 1)])
    b = molfile(["N", "O", "C", "C", "C", "C"], [(6, 5, 1), (5, 4, 1), (4, 3, 1), (3, 2, 2), (3, 1, 1)])
    rows = featurize(spark, [[a], [b]])
    for d in ("DFS8", "ECFC4", "ECFC6", "CATS2D", "SHED", "PubChem"):
        assert rows[0][d] == rows[1][d], d


def test_counts_add_over_fragments(spark):
    eth_els, eth_bonds = GOLDEN["ethanol"]
    both = molfile(eth_els + eth_els, eth_bonds + [(a + 3, b + 3, t) for a, b, t in eth_bonds])
    rows = featurize(spark, [[molfile(*GOLDEN["ethanol"])], [both]])
    for d in ("DFS8", "ECFC6"):
        assert rows[1][d] == {k: 2 * v for k, v in rows[0][d].items()}, d


def test_unreadable_and_empty(spark):
    rows = featurize(spark, [None, ["junk"], [molfile([], [])]])
    for i in (0, 1):
        assert all(rows[i][d.name] is None for d in SPARSE + SEMISPARSE)
    for d in SPARSE + SEMISPARSE:
        assert rows[2][d.name] is not None and len(rows[2][d.name]) == 0


def test_size_limit_nulls_one_column(spark):
    small = Descriptor("DFS8_SMALL", "DFS", "ELEMENT_SYMBOL", 8, "counts", max_atoms=5)
    rows = featurize(spark, [[molfile(*GOLDEN["decane"])]], [small, SPARSE[1]])
    assert rows[0].DFS8_SMALL is None and rows[0].DFS8 is not None


def test_no_zero_values(spark):
    rows = featurize(spark, [[molfile(*GOLDEN[n])] for n in sorted(GOLDEN)])
    for r in rows.values():
        for d in ("DFS8", "ECFC4", "ECFC6", "CATS2D", "SHED"):
            assert all(v != 0 and not math.isnan(v) for v in r[d].values())


def test_string_encoding_keeps_repeats(spark):
    strings = Descriptor("DFS8_LIST", "DFS", "ELEMENT_SYMBOL", 8, "strings")
    rows = featurize(spark, [[molfile(*GOLDEN["cyclopropane"])]], [strings])
    assert rows[0].DFS8_LIST == ["C"] * 3 + ["C-C"] * 3 + ["C-C-C"] * 3


def test_rejects_unknown_algorithm():
    assert Descriptor("x", "ecfc", "ELEMENT_SYMBOL", 2).problem()
    assert Descriptor("x", "MACCS", None, None, "bits").problem()
    assert Descriptor("x", "DFS", "ELEMENT_SYMBOL", 2, "values").problem()
    assert Descriptor("x", "DFS", "ELEMENT_SYMBOL", 0, "counts").problem() is None


def test_path_tokens_reverse_whole_symbols():
    assert reverse_path_token("Cl-C:C") == "C:C-Cl"
    assert canonical_key("path", "C=O-N-C") == canonical_key("path", "C-N-O=C")
    assert canonical_key("bond_pair", "H-C") == "bond_pair|C-H"


def test_paths_match_brute_force(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/compounds.parquet").select("mol_id", "batch_id", "mol_file")
    out = with_descriptors(with_molecule(df), [SPARSE[1]]).where(F.col("mol").isNotNull())
    checked = 0
    for r in out.select("mol", "DFS8").collect():
        assert r.DFS8 == dfs_counts(r.mol), r.mol
        checked += 1
    assert checked > 100


def test_expressions_alone_give_the_same_columns(spark):
    descriptors = [*SPARSE, *SEMISPARSE, Descriptor("PATHS", "DFS", "DAYLIGHT_INVARIANT_RING", 3, "strings"), Descriptor("ATOMS", "DFS", depth=0)]
    texts = [[molfile(*args)] for args in GOLDEN.values()] + [None, ["unreadable"]]
    mols = with_molecule(spark.createDataFrame(list(enumerate(texts)), "mol_id int, mol_file array<string>"))
    both = []
    for alone in (False, True):
        out = with_descriptors(mols, descriptors, keys=KEYS, expressions_only=alone)
        both.append(sorted(map(repr, out.select("mol_id", *(d.name for d in descriptors)).collect())))
    assert len(both[0]) == len(texts) and both[0] == both[1]


def test_paths_between_elements_need_no_neighbour_lists(spark):
    df = with_molecule(spark.createDataFrame([(1, None)], "id int, mol_file array<string>"))
    plans = [with_descriptors(df, [d])._jdf.queryExecution().executedPlan().toString() for d in (descriptor_tables.DFS8, descriptor_tables.ECFC4)]
    assert ["view(" in plan for plan in plans] == [False, True]


def test_types_of_atoms_are_found_with_their_pairs(spark):
    df = with_molecule(spark.createDataFrame([(name, [molfile(*GOLDEN[name])]) for name in ("acetic_acid", "glycine_zwitterion", "butyramide")], "id string, mol_file array<string>"))
    quick, plain = (with_descriptors(df, SEMISPARSE[1:], expressions_only=only) for only in (False, True))
    assert "view(" not in quick._jdf.queryExecution().executedPlan().toString()
    want = {row.id: row.CATS2D for row in plain.collect()}
    assert {row.id: row.CATS2D for row in quick.collect()} == want and want["acetic_acid"]["DN-1"] == 1


def test_key_bits_are_counted_in_one_pass(spark, data_dir, monkeypatch):
    folder, read = f"{data_dir}/sf0.001", spark.sparkContext.accumulator(0)
    seen = F.udf(lambda id: read.add(1) is None, "boolean").asNondeterministic()
    molecules = descriptor_tables.current_molecules(spark, folder)
    monkeypatch.setattr(descriptor_tables, "current_molecules", lambda *_: molecules.where(seen("mol_id")))
    rows = descriptor_tables.pubchem_bit_frequency(spark, folder).collect()
    n = molecules.count()
    assert read.value == n and rows and all(row.share == row.molecules / n for row in rows)
