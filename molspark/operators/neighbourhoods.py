"""Labels, circular environments and distances between typed atoms, of many molecules at once.

As for linear paths, an Arrow batch of molecules is one large graph, and each step out from the atoms is taken for all of them
together.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from molspark.operators.walks import ATOMS, SYMBOLS, around, lengths, runs

TYPES = np.array(["A", "D", "L", "N", "P"], object)


def parts(sizes: np.ndarray, most: int = ATOMS) -> list[slice]:
    """Runs of molecules with about `most` atoms together."""
    part = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def views(atoms: pa.ListArray, bonds: pa.ListArray) -> pa.StructArray:
    """Labels and adjacency lists of each molecule."""
    sizes = lengths(atoms)
    own, of = np.repeat(np.arange(len(sizes)), sizes), np.repeat(np.arange(len(sizes)), lengths(bonds))
    element, charge, isotope, held, ring = (atoms.flatten().field(name) for name in ("element", "charge", "isotope", "h_count", "in_ring"))
    a1, a2, kind, aromatic, bring = (bonds.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("a1", "a2", "bond_type", "aromatic", "in_ring"))
    first = np.cumsum(sizes) - sizes
    ends = np.concatenate([first[of] + a1, first[of] + a2]) - 1
    place = np.tile(runs(np.zeros(len(sizes), np.int64), lengths(bonds)), 2)
    order = np.lexsort([place, ends])
    symbol = np.tile(np.where(aromatic | ~np.isin(kind, (1, 2, 3)), 3, kind - 1), 2)[order]
    size = np.tile(np.where(aromatic | (kind == 4), 1.5, kind), 2)[order]
    around_ = pa.StructArray.from_arrays([
        pa.array(np.concatenate([a2, a1])[order], pa.int32()), pa.array(place[order], pa.int32()), pa.array(SYMBOLS[symbol], pa.string()),
        pa.array(size, pa.float64()), pa.array(np.tile(kind, 2)[order], pa.int32()),
    ], ["nb", "bi", "sym", "ord", "t"])
    starts = np.searchsorted(ends[order], np.arange(len(own) + 1))
    total = np.floor(np.bincount(ends[order], size, len(own))).astype(np.int64)
    # Many atoms are alike, so each label is spelled once.
    codes, names = pd.factorize(element.to_numpy(zero_copy_only=False))
    facts = np.array([codes, np.diff(starts), total, *(column.to_numpy(zero_copy_only=False) for column in (isotope, charge, held, ring))], np.int64)
    kinds, label = np.unique(facts, axis=1, return_inverse=True)
    labels = np.array([".".join([names[code], *map(str, rest)]) for code, *rest in kinds.T.tolist()], object)[label.ravel()]
    ends_of = lambda counts: pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    by_atom, by_bond = ends_of(sizes), ends_of(lengths(bonds))
    lists = {
        "adj": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), around_), "el": element, "inv": pa.array(labels, pa.string()),
        "h": held, "chg": charge, "iso": isotope, "ring": ring,
    }
    columns = [pa.array(sizes, pa.int32()), *(pa.ListArray.from_arrays(by_atom, column) for column in lists.values()), pa.ListArray.from_arrays(by_bond, pa.array(bring, pa.bool_()))]
    return pa.StructArray.from_arrays(columns, ["n", *lists, "bring"])


@cache
def molecule_views():
    """A function of molecules that gives the labels and adjacency lists which the descriptors read."""

    @F.arrow_udf(
        "struct<n:int,adj:array<array<struct<nb:int,bi:int,sym:string,ord:double,t:int>>>,el:array<string>,inv:array<string>,"
        "h:array<int>,chg:array<int>,iso:array<int>,ring:array<boolean>,bring:array<boolean>>"
    )
    def view(mol: pa.Array) -> pa.Array:
        atoms, bonds = mol.field("atoms"), mol.field("bonds")
        found = pa.concat_arrays([views(atoms[part], bonds[part]) for part in parts(lengths(atoms))])
        return pa.StructArray.from_arrays(found.flatten(), [field.name for field in found.type], mask=mol.is_null())

    return view


def environments(rounds: pa.ListArray, bonds: pa.ListArray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(identifiers of each molecule, identifier, count): all of round 0, later ones once for each set of bonds that they cover."""
    lists = rounds.flatten()
    ids = [lists.take(pa.array(np.arange(r, len(lists), depth + 1))).flatten().to_numpy(zero_copy_only=False) for r in range(depth + 1)]
    sizes = np.zeros(len(rounds), np.int64)
    sizes[rounds.is_valid().to_numpy(zero_copy_only=False)] = lengths(lists)[:: depth + 1]
    own, of_bonds = np.repeat(np.arange(len(sizes)), sizes), lengths(bonds)
    of = (np.cumsum(sizes) - sizes)[np.repeat(np.arange(len(sizes)), of_bonds)] - 1
    left, right = (of + bonds.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("a1", "a2"))
    # The bonds of a set are bits, by their places in the molecule.
    word, bit = np.divmod(runs(np.zeros(len(sizes), np.int64), of_bonds), 64)
    covered = np.zeros((max(word, default=0) + 1, len(own)), np.uint64)
    for end in (left, right):
        np.bitwise_or.at(covered, (word, end), np.uint64(1) << bit.astype(np.uint64))
    found = []
    for r in range(1, depth + 1):
        found.append((np.full(len(own), r), ids[r], own, *covered))
        wider = covered.copy()
        for old, new in zip(covered, wider, strict=True):
            np.bitwise_or.at(new, left, old[right])
            np.bitwise_or.at(new, right, old[left])
        covered = wider
    if found:
        level, later, owner, *sets = map(np.concatenate, zip(*found, strict=True))
        some = np.flatnonzero(np.any(sets, axis=0))
        order = some[np.lexsort([later[some], level[some], *(column[some] for column in sets), owner[some]])]
        first = np.ones(len(order), bool)
        first[1:] = np.any([column[order][1:] != column[order][:-1] for column in (owner, *sets)], axis=0)
        own, ids[0] = np.concatenate([own, owner[order[first]]]), np.concatenate([ids[0], later[order[first]]])
    kinds, place = np.unique(ids[0].astype(np.int64).view(np.uint64), return_inverse=True)
    pairs, count = np.unique(own * max(len(kinds), 1) + place, return_counts=True)
    molecule, place = np.divmod(pairs, max(len(kinds), 1))
    return np.bincount(molecule, minlength=len(sizes)), np.array([f"{kind:016x}" for kind in kinds.tolist()], object)[place], count


@cache
def environment_counts(depth: int):
    """A function of the atoms' identifiers by round and of bonds that counts the circular identifiers, in their order."""

    @F.arrow_udf("map<string,double>")
    def count(rounds: pa.Array, bonds: pa.Array) -> pa.Array:
        found = [environments(rounds[part], bonds[part], depth) for part in parts(lengths(bonds))]
        sizes, keys, counts = map(np.concatenate, zip(*found, strict=True))
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pa.MapArray.from_arrays(ends, pa.array(keys, pa.string()), pa.array(counts, pa.float64()), mask=rounds.is_null())

    return count


def distances(sources: np.ndarray, first: np.ndarray, sizes: np.ndarray, starts: np.ndarray, neighbour: np.ndarray, most: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(source, atom, bonds between them) for all atoms within `most` bonds of each source; `first` and `sizes` are those of its molecule."""
    cells = np.cumsum(sizes) - sizes - first  # a source has a cell for every atom of its molecule
    seen = np.zeros(sizes.sum(), bool)
    of, at, found, distance = np.arange(len(sources)), sources, [], 0
    while len(at):
        seen[cells[of] + at] = True
        found.append((sources[of], at, np.full(len(at), distance)))
        if distance == most:
            break
        bonds = starts[at + 1] - starts[at]
        of, at = np.repeat(of, bonds), neighbour[runs(starts[at], bonds)]
        cell = cells[of] + at
        new = np.unique(np.where(seen[cell], -1, cell), return_index=True)[1]
        new = new[~seen[cell[new]]]
        of, at, distance = of[new], at[new], distance + 1
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 3


def atom_types(atoms: pa.ListArray, bonds: pa.ListArray, first: np.ndarray) -> np.ndarray:
    """Which atoms are of each pharmacophore type, one row for a type; `first` has the number of each molecule's first atom."""
    element, charge, held = (atoms.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("element", "charge", "h_count"))
    left, right, kind = (bonds.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("a1", "a2", "bond_type"))
    of = first[np.repeat(np.arange(len(bonds)), lengths(bonds))] - 1
    own, other, double = np.concatenate([of + left, of + right]), np.concatenate([of + right, of + left]), np.tile(kind == 2, 2)
    carbon, nitrogen, oxygen, sulfur = (element == symbol for symbol in ("C", "N", "O", "S"))

    def neighbours(wanted: np.ndarray) -> np.ndarray:
        return np.bincount(own[wanted], minlength=len(element))

    bonded = neighbours(np.ones(len(own), bool))
    among_carbon = (carbon | sulfur & (bonded == 2)) & (bonded > 0) & (neighbours(carbon[other]) == bonded)
    hydroxyl, oxo = (oxygen & (held > 0))[other], oxygen[other] & double
    # An acid's two oxygens are different atoms.
    acid = (neighbours(hydroxyl) > 0) & (neighbours(oxo) > 0) & (neighbours(hydroxyl | oxo) > 1)
    return np.array([
        oxygen | nitrogen & (held == 0),
        oxygen & (held > 0) | nitrogen & np.isin(held, (1, 2)),
        np.isin(element, ("Cl", "Br", "I")) | among_carbon,
        (charge < 0) | (carbon | sulfur | (element == "P")) & acid,
        (charge > 0) | nitrogen & (held == 2),
    ])


def typed_pairs(atoms: pa.ListArray, bonds: pa.ListArray, most: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(entries of each molecule, pair of types, distance, count), in the order of pairs and distances."""
    sizes = lengths(atoms)
    own, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    has = atom_types(atoms, bonds, first)
    starts, neighbour, _ = around(bonds, first, len(own))
    typed = np.flatnonzero(has.any(axis=0))
    a, b, distance = distances(typed, first[own[typed]], sizes[own[typed]], starts, neighbour, most)
    wanted = (a <= b) & has.any(axis=0)[b]
    a, b, distance = a[wanted], b[wanted], distance[wanted]
    longest, found = max(distance, default=0) + 1, [np.zeros(0, np.int64)]
    for x in range(len(TYPES)):
        for y in range(len(TYPES)):
            # An atom makes a pair with itself once for any two of its types.
            both = np.flatnonzero(has[x, a] & has[y, b] & ((a != b) | (x <= y)))
            found.append((own[a[both]] * len(TYPES) ** 2 + min(x, y) * len(TYPES) + max(x, y)) * longest + distance[both])
    entries, count = np.unique(np.concatenate(found), return_counts=True)
    entries, distance = np.divmod(entries, longest)
    molecule, pair = np.divmod(entries, len(TYPES) ** 2)
    return np.bincount(molecule, minlength=len(sizes)), np.add.outer(TYPES, TYPES).ravel()[pair], distance, count


@cache
def pair_counts(most: int | None):
    """A function of molecules that counts the pairs of atoms with pharmacophore types by types and distance."""

    @F.arrow_udf("array<struct<k:struct<xy:string,d:int>,c:int>>")
    def count(mol: pa.Array) -> pa.Array:
        atoms, bonds = mol.field("atoms"), mol.field("bonds")
        found = [typed_pairs(atoms[part], bonds[part], most) for part in parts(lengths(atoms))]
        sizes, pairs, distance, counts = map(np.concatenate, zip(*found, strict=True))
        keys = pa.StructArray.from_arrays([pa.array(pairs, pa.string()), pa.array(distance, pa.int32())], ["xy", "d"])
        entries = pa.StructArray.from_arrays([keys, pa.array(counts, pa.int32())], ["k", "c"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), entries, mask=mol.is_null())

    return count
