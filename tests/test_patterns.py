"""Ring and neighbour patterns on molecules worked out by hand, and against plain Python."""

from collections import Counter
from itertools import combinations

import pytest
from bruteforce import graph
from molfiles import GOLDEN, molfile

from molspark.operators.descriptors import Descriptor, canonical_key, with_descriptors
from molspark.operators.graph import with_molecule
from molspark.plans.descriptor_tables import neighbour_patterns, ring_patterns
from molspark.plans.molecules import readable_deliveries

HEXAGON = [(i, i % 6 + 1, 4) for i in range(1, 7)]


def ring(*methyls, first="C"):
    """An aromatic ring of six with methyl groups at the given places."""
    return [first, *["C"] * (5 + len(methyls))], HEXAGON + [(place, 7 + i, 1) for i, place in enumerate(methyls)]


MOLECULES = {
    "water": (["O"], []),
    "formaldehyde": (["C", "O"], [(1, 2, 2)]),
    "benzene": GOLDEN["benzene_kekule"],
    "pyridine": ring(first="N"),
    "cyclohexane": (["C"] * 6, [(a, b, 1) for a, b, _ in HEXAGON]),
    "ortho": ring(2, 3),
    "ortho, numbered otherwise": ring(6, 1),
    "meta": ring(1, 5),
    "para": ring(3, 6),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("patterns")
    rows = [(i, 1, [molfile(*molecule)]) for i, molecule in enumerate(MOLECULES.values())]
    rows += [rows[0], (90, 1, None), (91, 1, ["not a molecule"]), (92, 1, [molfile([], [])])]
    spark.createDataFrame(rows, "mol_id long, batch_id long, mol_file array<string>").write.parquet(f"{path}/compounds.parquet")
    return str(path)


def by_name(rows, count):
    names = list(MOLECULES)
    found = {name: {} for name in names}
    for row in rows:
        found[names[row.mol_id]][row.pattern] = row[count]
    return found


def test_rings_are_told_apart_whatever_their_numbering(spark, folder):
    rows = ring_patterns(spark, folder).collect()
    assert {row.size for row in rows} == {6}
    found = by_name(rows, "rings")
    assert found["benzene"] == {"C:C:C:C:C:C:": 1}
    assert found["pyridine"] == {"C:C:C:C:C:N:": 1}
    assert found["cyclohexane"] == {"C-C-C-C-C-C-": 1}
    assert found["ortho"] == found["ortho, numbered otherwise"] == {"C(-C):C(-C):C:C:C:C:": 1}
    assert found["meta"] == {"C(-C):C:C(-C):C:C:C:": 1}
    assert found["para"] == {"C(-C):C:C:C(-C):C:C:": 1}
    assert found["water"] == {}


def test_neighbours_count_hydrogens_and_each_atom_once(spark, folder):
    found = by_name(neighbour_patterns(spark, folder).collect(), "atoms")
    assert found["water"] == {"O(~H)": 1, "O(~H)(~H)": 1, "O(-H)": 1, "O(-H)(-H)": 1}
    assert {"C(~H)(~H)(~O)": 1, "C(-H)(=O)": 1, "O(=C)": 1}.items() <= found["formaldehyde"].items()
    assert found["benzene"]["C(:C)(:C)"] == 6


def test_neighbours_agree_with_plain_python(spark, folder):
    expected = {}
    for row in readable_deliveries(spark, folder).collect():
        around, labels = graph(row.mol)
        counts = Counter()
        for atom in row.mol.atoms:
            own = [(symbol, labels[other]) for other, symbol in around[atom.idx]] + [("-", "H")] * atom.h_count
            sets = {tuple(sorted(f"({'~' if any_bond else symbol}{element})" for symbol, element in some)) for any_bond in (0, 1) for n in range(1, 5) for some in combinations(own, n)}
            counts.update(atom.element + "".join(some) for some in sets)
        expected[row.mol_id, row.batch_id] = dict(counts)
    found = {key: {} for key in expected}
    for row in neighbour_patterns(spark, folder).collect():
        if (row.mol_id, row.batch_id) in found:
            found[row.mol_id, row.batch_id][row.pattern] = row.atoms
    different = {key: set(found[key].items()) ^ set(expected[key].items()) for key in expected}
    assert not [(key, sorted(items)[:5]) for key, items in different.items() if items][:3]


def test_a_key_table_can_ask_for_them(spark, folder):
    keys = [
        (0, "ring", "N:C:C:C:C:C:", 1), (1, "ring", "C:C:C:C:C:C:", 1), (2, "ring", "C-C-C-C-C-C-", 1), (3, "ring", "C:C:C(-C):C(-C):C:C:", 1),
        (4, "neighbours", "C(=O)(-H)(-H)", 1), (5, "neighbours", "C(~C)(~C)(~C)", 2), (6, "ring_kind", "6 aromatic carbon", 1),
        (7, "ring_kind", "6 aromatic nitrogen", 1), (8, "ring_kind", "6 saturated carbon", 1), (9, "ring_size", "6", 1), (10, "unheard of", "C", 1),
    ]
    mols = with_molecule(spark.read.parquet(f"{folder}/compounds.parquet").where("mol_id < 90").distinct())
    rows = with_descriptors(mols, [Descriptor("bits", "PUBCHEM", None, None, "bits")], keys=keys).select("mol_id", "bits").collect()
    found = {list(MOLECULES)[row.mol_id]: row.bits for row in rows}
    assert found["pyridine"] == [0, 7, 9]
    assert found["benzene"] == [1, 6, 9]
    assert found["cyclohexane"] == [2, 8, 9]
    assert found["ortho"] == [3, 5, 6, 9]
    assert found["para"] == [5, 6, 9]
    assert found["formaldehyde"] == [4]


def test_keys_may_be_written_from_any_atom_on():
    assert canonical_key("ring", "C:N(-C):C(-O)(=O):") == canonical_key("ring", "N(-C):C:C(=O)(-O):") == "ring|C(-O)(=O):C:N(-C):"
    assert canonical_key("neighbours", "C(=O)(-H)") == "neighbours|C(-H)(=O)"
