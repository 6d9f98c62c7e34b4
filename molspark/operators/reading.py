"""Molfiles of many molecules at once.

An Arrow batch of molfiles is one table of lines, whose fixed columns are cut out and turned into numbers together, and then
one large graph, in which hydrogens, rings and aromatic bonds are found for all molecules in the same steps.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from molspark.operators.walks import lengths, runs

#: Characters of molfiles that are taken together, which bounds the lines held in memory.
CHARACTERS = 4_000_000
MISSING = np.iinfo(np.int64).min
PROBLEMS = np.array([
    None, "first molfile is blank", "no counts line", "counts line is not numeric", "not a V2000 connection table",
    "fewer atom or bond lines than counted", "blank element symbol", "bond to an atom outside the atom block",
    "bond joins an atom to itself", "repeated bond", "bond type outside 1-4",
], object)
#: Charges by their codes in the atom block.
CHARGES = {1: 3, 2: 2, 3: 1, 5: -1, 6: -2, 7: -3}
#: Allowed valences without a charge, lowest first.
VALENCES = {
    "B": (3,), "C": (4,), "Si": (4,), "N": (3,), "O": (2,), "P": (3, 5), "S": (2, 4, 6), "F": (1,), "Cl": (1,), "Br": (1,), "I": (1,),
}
ORDERS = np.array([0, 1, 2, 3, 1.5])


def number(text: str) -> int:
    text = text.strip("".join(map(chr, [*range(33), 127])))
    return int(text) if re.fullmatch("[+-]?[0-9]+", text) else MISSING


def numbers(lines: pa.Array, start: int, width: int) -> np.ndarray:
    """The numbers in some columns of the lines. They have few different texts, each of which is read once."""
    found = pc.utf8_slice_codeunits(lines, start, start + width).dictionary_encode()
    return np.array([*map(number, found.dictionary.to_pylist())], np.int64)[found.indices.to_numpy()]


def holds(owner: np.ndarray, molecules: int) -> np.ndarray:
    """Which molecules are among the owners."""
    return np.bincount(owner, minlength=molecules) > 0


class Tables:
    """What molfiles say: the first problem of each, its atoms and bonds, and its property lines.

    Atoms are numbered through the batch. Molfiles with a problem have no atoms and bonds.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "")
        lines = pc.split_pattern(texts, "\n")
        count = lengths(lines)
        self.molecules, self.first_line = len(count), np.cumsum(count) - count
        self.lines = lines.flatten()
        if pc.any(pc.ends_with(self.lines, "\r")).as_py():
            self.lines = pc.replace_substring_regex(self.lines, "\r$", "")
        header = self.lines.take(pa.array(np.where(count > 3, self.first_line + 3, 0)))
        atoms, bonds = numbers(header, 0, 3), numbers(header, 3, 3)
        blank = pc.equal(pc.utf8_trim(texts, " \t\n\x0b\f\r"), "").to_numpy(zero_copy_only=False)
        version = pc.equal(pc.utf8_slice_codeunits(header, 34, 39), "V2000").to_numpy(zero_copy_only=False)
        uncounted = (atoms < 0) | (bonds < 0)
        self.problem = np.select([blank, count < 4, uncounted, ~version, count < 4 + atoms + bonds], range(1, 6), 0)
        atoms, bonds = (np.where(self.problem == 0, size, 0) for size in (atoms, bonds))
        self.properties = self.first_line + 4 + atoms + bonds
        self._read_atoms(atoms)
        self._read_bonds(atoms, bonds)
        sound = self.problem == 0
        kept, kept_bonds = sound[self.own], sound[self.bond_own]
        self.atoms = np.where(sound, atoms, 0)
        self.first = np.cumsum(self.atoms) - self.atoms
        self.own, self.element, self.charge = self.own[kept], self.element[kept], self.charge[kept]
        of = self.first[self.bond_own[kept_bonds]] - 1
        self.left, self.right, self.kind = of + self.left[kept_bonds], of + self.right[kept_bonds], self.kind[kept_bonds]

    def _read_atoms(self, atoms: np.ndarray) -> None:
        self.own = np.repeat(np.arange(self.molecules), atoms)
        lines = self.lines.take(pa.array(runs(self.first_line + 4, atoms)))
        symbols = pc.utf8_trim(pc.utf8_slice_codeunits(lines, 31, 34), " ").dictionary_encode()
        self.element, self.names = symbols.indices.to_numpy(), np.array(symbols.dictionary.to_pylist(), object)
        codes = numbers(lines, 36, 3)
        self.charge = sum(((codes == code) * charge for code, charge in CHARGES.items()), np.zeros(len(codes), np.int64))
        self._found(6, self.own[(self.names == "")[self.element]])

    def _read_bonds(self, atoms: np.ndarray, bonds: np.ndarray) -> None:
        self.bond_own = own = np.repeat(np.arange(self.molecules), bonds)
        lines = self.lines.take(pa.array(runs(self.first_line + 4 + atoms, bonds)))
        a, b, self.kind = (numbers(lines, start, 3) for start in (0, 3, 6))
        self.left, self.right = np.minimum(a, b), np.maximum(a, b)
        self._found(7, own[(self.left < 1) | (self.right > atoms[own])])
        self._found(8, own[a == b])
        # Numbers have three digits at most; those outside the atom block were found above.
        pairs = (own * 1000 + np.clip(self.left, 0, 999)) * 1000 + np.clip(self.right, 0, 999)
        self._found(9, np.delete(own, np.unique(pairs, return_index=True)[1]))
        self._found(10, own[(self.kind < 1) | (self.kind > 4)])

    def _found(self, problem: int, own: np.ndarray) -> None:
        self.problem = np.where((self.problem == 0) & holds(own, self.molecules), problem, self.problem)

    def entries(self) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For charges and isotopes: molecules with such a line, and atoms with their values, in the order of the file."""
        at = np.flatnonzero(pc.starts_with(self.lines, "M  ").to_numpy(zero_copy_only=False))
        own = np.searchsorted(self.first_line, at, "right") - 1
        listed = (at >= self.properties[own]) & (self.problem[own] == 0)
        at, own = at[listed], own[listed]
        tags = pc.utf8_slice_codeunits(self.lines.take(pa.array(at)), 3, 6).to_numpy(zero_copy_only=False)
        end = np.full(self.molecules, len(self.lines))
        np.minimum.at(end, own[tags == "END"], at[tags == "END"])
        return {tag: self._entries(at[chosen], own[chosen]) for tag in ("CHG", "ISO") for chosen in [(tags == tag) & (at < end[own])]}

    def _entries(self, at: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lines = self.lines.take(pa.array(at))
        count = numbers(lines, 6, 3)
        found = [np.zeros((4, 0), np.int64)]
        for k in range(max(count, default=0)):
            has = np.flatnonzero(count > k)
            some = lines.take(pa.array(has))
            found.append(np.array([has, np.full(len(has), k), numbers(some, 9 + 8 * k, 4), numbers(some, 13 + 8 * k, 4)]))
        line, k, atom, value = np.concatenate(found, axis=1)
        order = np.lexsort([k, line])
        order = order[((atom >= 1) & (atom <= self.atoms[own[line]]))[order]]
        return own, self.first[own[line[order]]] + atom[order] - 1, np.where(value == MISSING, 0, value)[order]


def neighbours(left: np.ndarray, right: np.ndarray, atoms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, neighbour, bond): the neighbours of atom i stand from starts[i] to starts[i + 1]."""
    own = np.concatenate([left, right])
    order = np.argsort(own, kind="stable")
    bond = np.tile(np.arange(len(left)), 2)
    return np.searchsorted(own[order], np.arange(atoms + 1)), np.concatenate([right, left])[order], bond[order]


def step(at: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each neighbour of each of the atoms `at`: the place in `at`, and the place among the neighbours."""
    sizes = starts[at + 1] - starts[at]
    return np.repeat(np.arange(len(at)), sizes), runs(starts[at], sizes)


def ring_bonds(own: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bonds in rings: those off a breadth-first spanning forest, and those that their ends climb until they meet."""
    starts, neighbour, _ = neighbours(left, right, len(own))
    level, parent = np.full(len(own), -1), np.full(len(own), -1)
    while len(unseen := np.flatnonzero(level < 0)):
        front, depth = unseen[np.unique(own[unseen], return_index=True)[1]], 0
        while len(front):
            level[front] = depth
            of, to = step(front, starts)
            free = level[neighbour[to]] < 0
            parent[neighbour[to[free]]] = front[of[free]]
            front, depth = np.unique(neighbour[to[free]]), depth + 1
    tree = (parent[left] == right) | (parent[right] == left)
    climbed = np.zeros(len(own), bool)
    a, b = left[~tree], right[~tree]
    while len(a):
        lower = level[a] >= level[b]
        climbed[np.where(lower, a, b)] = True
        a, b = np.where(lower, parent[a], a), np.where(lower, b, parent[b])
        a, b = a[a != b], b[a != b]
    return ~tree | climbed[np.where(parent[left] == right, left, right)]


def aromatic_bonds(left: np.ndarray, right: np.ndarray, electrons: np.ndarray) -> np.ndarray:
    """Places of the bonds in cycles of 5 to 7 atoms with six electrons together."""
    starts, neighbour, bond = neighbours(left, right, len(electrons))
    atoms, bonds = [np.flatnonzero(np.diff(starts) > 1)], []
    total, found = electrons[atoms[0]], [np.zeros(0, np.int64)]
    for size in range(1, 8):
        of, to = step(atoms[-1], starts)
        new = neighbour[to]
        if size >= 5:
            closed = (new == atoms[0][of]) & (total[of] == 6)
            found += [bond[to[closed]], *(column[of[closed]] for column in bonds)]
        free = (new > atoms[0][of]) & (total[of] + electrons[new] <= 6)
        for before in atoms[1:-1]:
            free &= new != before[of]
        of, to, new = of[free], to[free], new[free]
        total = total[of] + electrons[new]
        atoms, bonds = [*(column[of] for column in atoms), new], [*(column[of] for column in bonds), bond[to]]
    return np.concatenate(found)


def pi_electrons(element: np.ndarray, charge: np.ndarray, left: np.ndarray, right: np.ndarray, kind: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Electrons that each ring atom gives to an aromatic cycle; -1 where it cannot be part of one."""
    atoms = len(element)
    ends, others = np.concatenate([left, right]), np.concatenate([right, left])
    kinds, rings = np.tile(kind, 2), np.tile(ring, 2)
    carbon, hetero = element == "C", np.isin(element, ["N", "O", "S"])
    pair = (carbon & (charge < 0)) | ((hetero | (element == "P")) & (charge == 0) & ~holds(ends[kinds != 1], atoms))
    none = carbon & ((charge > 0) | holds(ends[(kinds == 2) & hetero[others]], atoms))
    return np.select([~holds(ends[rings], atoms), holds(ends[(kinds == 2) & rings], atoms), pair, none], [-1, 1, 2, 0], -1)


def hydrogens(element: np.ndarray, names: np.ndarray, charge: np.ndarray, explicit: np.ndarray, ends: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Hydrogens of each atom: those written, and those that fill it up to its next allowed valence."""
    atoms = len(element)
    bonded = explicit + np.bincount(ends, ORDERS[kinds], atoms)
    allowed = np.array([(VALENCES.get(name, ()) + (np.inf,) * 3)[:3] for name in names]).reshape(-1, 3)[element]
    change = np.select([(names == "B")[element], np.isin(names, ["C", "Si"])[element]], [-charge, -abs(charge)], charge)
    allowed = allowed + change[:, None]
    allowed[holds(ends[kinds == 4], atoms), 1:] = np.inf
    free = np.where(allowed >= bonded[:, None], allowed, np.inf).min(axis=1, initial=np.inf) - bonded
    return explicit + np.floor(np.where(np.isfinite(free), free, 0)).astype(np.int64)


def listed(sizes: np.ndarray, **columns: np.ndarray) -> pa.ListArray:
    """Lists of structs with these columns."""
    types = {"b": pa.bool_(), "O": pa.string(), "i": pa.int32()}
    arrays = [pa.array(column, types[column.dtype.kind]) for column in columns.values()]
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.StructArray.from_arrays(arrays, [*columns]))


def graphs(texts: pa.Array, aromatize: bool) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """The problem, the atoms and the bonds of each molfile."""
    read = Tables(texts)
    own, element, charge, left, right, kind = read.own, read.element, read.charge, read.left, read.right, read.kind
    isotope, entries = np.zeros(len(own), np.int64), read.entries()
    charge[holds(entries["CHG"][0], read.molecules)[own]] = 0  # such lines supersede the atom block
    for column, tag in ((charge, "CHG"), (isotope, "ISO")):
        column[entries[tag][1]] = entries[tag][2]
    # Hydrogens on one heavy atom are counted there instead of being atoms.
    hydrogen = (read.names == "H")[element]
    to = np.zeros(len(own), np.int64)
    to[left], to[right] = right, left
    folded = hydrogen & (np.bincount(np.concatenate([left, right]), minlength=len(own)) == 1) & ~hydrogen[to]
    explicit = np.bincount(to[folded], minlength=len(own))[~folded]
    place, between = np.cumsum(~folded) - 1, ~folded[left] & ~folded[right]
    own, element, charge, isotope = (column[~folded] for column in (own, element, charge, isotope))
    left, right, kind = place[left[between]], place[right[between]], kind[between]

    ends, symbols = np.concatenate([left, right]), read.names[element]
    ring = ring_bonds(own, left, right)
    aromatic = kind == 4
    if aromatize:
        electrons = pi_electrons(symbols, charge, left, right, kind, ring)
        usable = np.flatnonzero(ring & (electrons[left] >= 0) & (electrons[right] >= 0))
        aromatic[usable[aromatic_bonds(left[usable], right[usable], electrons)]] = True
    sizes = np.bincount(own, minlength=read.molecules)
    first = (np.cumsum(sizes) - sizes) - 1
    atoms = listed(sizes, idx=np.arange(len(own)) - first[own], element=symbols, charge=charge, isotope=isotope,
                   h_count=hydrogens(element, read.names, charge, explicit, ends, np.tile(kind, 2)), in_ring=holds(ends[np.tile(ring, 2)], len(own)))
    bonds = listed(np.bincount(own[left], minlength=read.molecules), a1=left - first[own[left]], a2=right - first[own[left]],
                   bond_type=kind, aromatic=aromatic, in_ring=ring)
    return read.problem, atoms, bonds


def parts(texts: pa.Array) -> list[pa.Array]:
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // CHARACTERS
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    return [texts[a:b] for a, b in zip(edges, edges[1:])]


@cache
def molecule_graphs(mol_type: str, aromatize: bool):
    """A function of molfile texts that gives a struct of the molecule and its problem, one of which is NULL."""

    @F.arrow_udf(f"struct<mol:{mol_type},reason:string>")
    def read(texts: pa.Array) -> pa.Array:
        found = [graphs(part, aromatize) for part in parts(texts)]
        problem = np.concatenate([part[0] for part in found])
        atoms, bonds = (pa.concat_arrays([part[i] for part in found]) for i in (1, 2))
        mol = pa.StructArray.from_arrays([atoms, bonds], ["atoms", "bonds"], mask=pa.array(problem > 0))
        return pa.StructArray.from_arrays([mol, pa.array(PROBLEMS[problem], pa.string())], ["mol", "reason"])

    return read


@cache
def molfile_problems():
    """A function of molfile texts that gives the first problem of each, NULL where it can be read."""

    @F.arrow_udf("string")
    def check(texts: pa.Array) -> pa.Array:
        return pa.array(PROBLEMS[np.concatenate([Tables(part).problem for part in parts(texts)])], pa.string())

    return check
