"""Molfile reading: fields, hydrogens, rings, aromaticity and unreadable rows."""

import pytest
from molfiles import GOLDEN, chain, molfile
from pyspark.sql import functions as F

from molspark.operators.graph import with_molecule, with_reason

ETHANOL = molfile(*GOLDEN["ethanol"])


def mols(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, mol_file array<string>")
    return {r.id: r for r in with_molecule(df).collect()}


def atoms(row):
    return [(a.element, a.charge, a.isotope, a.h_count, a.in_ring) for a in row.mol.atoms]


def test_golden_hydrogens_and_charges(spark):
    names = ["methane", "ethanol", "acetic_acid", "butyramide", "glycine_zwitterion", "sodium_chloride", "decane"]
    rows = mols(spark, [[molfile(*GOLDEN[n])] for n in names])
    h = {n: [a[3] for a in atoms(rows[i])] for i, n in enumerate(names)}
    assert h["methane"] == [4]
    assert h["ethanol"] == [3, 2, 1]
    assert h["acetic_acid"] == [3, 0, 0, 1]
    assert h["butyramide"] == [3, 2, 2, 0, 0, 2]
    assert h["glycine_zwitterion"] == [3, 2, 0, 0, 0]
    assert h["sodium_chloride"] == [0, 0]
    assert h["decane"] == [3] + [2] * 8 + [3]
    assert [a[1] for a in atoms(rows[4])] == [1, 0, 0, 0, -1]


def test_unreadable_rows_keep_their_place(spark):
    truncated = "\n".join(ETHANOL.split("\n")[:6])
    v3000 = ETHANOL.replace("V2000", "V3000")
    missing_atom = molfile(["C", "C"], [(1, 3, 1)])
    bad_counts = ETHANOL.replace("  3  2  0", "  x  2  0")
    rows = mols(spark, [None, [], [None], [""], ["not a molfile"], ["junk", ETHANOL],
                        truncated and [truncated], [v3000], [missing_atom], [bad_counts],
                        [molfile(["C", "C"], [(1, 2, 5)])], [molfile(["C", "C"], [(1, 2, 1), (2, 1, 1)])],
                        [molfile(["C", "C"], [(1, 1, 1)])], [molfile(["C", " "], [])]])
    assert len(rows) == 14
    for r in rows.values():
        assert r.mol is None and r.mol_reason


def test_second_molfile_is_ignored(spark):
    rows = mols(spark, [[ETHANOL, "not a molfile"], [ETHANOL]])
    assert atoms(rows[0]) == atoms(rows[1])


def test_layout_variants_read_the_same(spark):
    plain = molfile(*GOLDEN["ethanol"])
    crlf = molfile(*GOLDEN["ethanol"], crlf=True)
    blank = molfile(*GOLDEN["ethanol"], blank_title=True)
    no_end = molfile(*GOLDEN["ethanol"], end=False)
    explicit_h = molfile(["C", "C", "O", "H", "H", "H"], [(1, 2, 1), (2, 3, 1), (1, 4, 1), (1, 5, 1), (3, 6, 1)])
    renumbered = molfile(["O", "C", "C"], [(1, 2, 1), (2, 3, 1)])
    rows = mols(spark, [[plain], [crlf], [blank], [no_end], [explicit_h], [renumbered]])
    ref = sorted(atoms(rows[0]))
    for i in range(1, 6):
        assert sorted(atoms(rows[i])) == ref


def test_charge_lines_supersede_atom_block(spark):
    by_block = molfile(*GOLDEN["glycine_zwitterion"])
    by_lines = molfile(["N", "C", "C", "O", "O"], GOLDEN["glycine_zwitterion"][1], chg_lines=[[(1, 1), (5, -1)]])
    mixed = molfile(GOLDEN["glycine_zwitterion"][0], GOLDEN["glycine_zwitterion"][1], chg_lines=[[(1, 1)]])
    rows = mols(spark, [[by_block], [by_lines], [mixed]])
    assert atoms(rows[0]) == atoms(rows[1])
    assert [a[1] for a in atoms(rows[2])] == [1, 0, 0, 0, 0]


def test_isotopes(spark):
    rows = mols(spark, [[molfile(["C", "C"], [(1, 2, 1)], isotopes=[(2, 13)])]])
    assert [a[2] for a in atoms(rows[0])] == [0, 13]


def test_rings_and_aromaticity(spark):
    toluene = (["C"] * 7, [(1, 2, 2), (2, 3, 1), (3, 4, 2), (4, 5, 1), (5, 6, 2), (6, 1, 1), (1, 7, 1)])
    pyrrole = (["N", "C", "C", "C", "C"], [(1, 2, 1), (2, 3, 2), (3, 4, 1), (4, 5, 2), (5, 1, 1)])
    cyclohexene = (["C"] * 6, [(1, 2, 2), (2, 3, 1), (3, 4, 1), (4, 5, 1), (5, 6, 1), (6, 1, 1)])
    biphenyl_link = (["C"] * 8, [(1, 2, 1), (2, 3, 1), (3, 1, 1), (3, 4, 1), (4, 5, 1), (5, 6, 1), (6, 4, 1), (6, 7, 1)])
    rows = mols(spark, [[molfile(*toluene)], [molfile(*pyrrole)], [molfile(*cyclohexene)], [molfile(*biphenyl_link)]])
    tol = rows[0].mol.bonds
    assert [b.aromatic for b in tol] == [True] * 6 + [False]
    assert [b.in_ring for b in tol] == [True] * 6 + [False]
    assert all(b.aromatic for b in rows[1].mol.bonds)
    assert atoms(rows[1])[0][3] == 1
    assert not any(b.aromatic for b in rows[2].mol.bonds)
    link = rows[3].mol.bonds
    assert [b.in_ring for b in link] == [True, True, True, False, True, True, True, False]


def test_wide_atom_numbers(spark):
    els, bonds = chain("C", 120)
    text = molfile(els, bonds)
    assert "100101  1" in text
    rows = mols(spark, [[text]])
    assert len(rows[0].mol.atoms) == 120 and len(rows[0].mol.bonds) == 119


def test_zero_atoms_is_readable(spark):
    rows = mols(spark, [[molfile([], [])]])
    assert rows[0].mol is not None and rows[0].mol.atoms == [] and rows[0].mol_reason is None


@pytest.mark.parametrize("name", sorted(GOLDEN))
def test_bond_ends_are_ordered(spark, name):
    rows = mols(spark, [[molfile(*GOLDEN[name])]])
    for b in rows[0].mol.bonds:
        assert b.a1 < b.a2


def test_expressions_alone_read_the_same(spark):
    sulfone = (["C", "S", "O", "O", "C"], [(1, 2, 1), (2, 3, 2), (2, 4, 2), (2, 5, 1)])
    naphthalene = (["C"] * 10, [(1, 2, 2), (2, 3, 1), (3, 4, 2), (4, 5, 1), (5, 6, 2), (6, 7, 1), (7, 8, 2), (8, 9, 1), (9, 10, 2), (10, 1, 1), (5, 10, 1)])
    ethanol = GOLDEN["ethanol"]
    texts = [molfile(*args) for args in (*GOLDEN.values(), sulfone, naphthalene, (["H", "H"], [(1, 2, 1)]), (["C", "H", "H"], [(2, 1, 1)]))]
    texts += [molfile(*ethanol, chg_lines=[[(1, 1), (9, 1)], [(1, -1)]], isotopes=[(3, 18)]), molfile(*ethanol, crlf=True), molfile(*ethanol, title="\u00e9thanol")]
    # Made-up damage to a sound molfile.
    texts += [ETHANOL.replace(*change) for change in (("  3  2", " +3  2"), ("  3  2", "  3 -2"), ("  3  2", "  3  9"), (" O ", " \u00e9 "), (" C ", "   "), ("  1  2  1", "  1  2  x"), ("V2000", "V200"))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([None, [], [None], ["", ETHANOL], [" \n\t\r\n"], *([t] for t in texts)])], "id int, mol_file array<string>")
    for aromatize in (True, False):
        read, same = (sorted(map(repr, with_molecule(df, aromatize=aromatize, expressions_only=alone).collect())) for alone in (False, True))
        assert len(read) == len(texts) + 5 and read == same
    assert {r.id: r.mol_reason for r in with_reason(df).collect()} == {r.id: r.mol_reason for r in with_molecule(df).collect()}


def test_molecules_are_read_in_batches(spark):
    df = spark.createDataFrame([(1, [ETHANOL])], "id int, mol_file array<string>")
    plans = [with_molecule(df, expressions_only=alone)._jdf.queryExecution().executedPlan().toString() for alone in (False, True)]
    assert ["ArrowEvalPython" in plan for plan in plans] == [True, False]
