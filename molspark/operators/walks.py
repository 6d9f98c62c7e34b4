"""Linear paths of many molecules at once.

An Arrow batch of molecules is one large graph. All paths of a length are grown by one bond together, as columns of atom
numbers, and paths that read alike share a number, so a key is spelled once for a batch however often it occurs.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

#: Atoms of molecules that are taken together, which bounds the paths held in memory.
ATOMS = 20_000
SYMBOLS = np.array(["-", "=", "#", ":"], object)


def around(bonds: pa.ListArray, first: np.ndarray, atoms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, neighbour, bond symbol): the neighbours of atom i stand from starts[i] to starts[i + 1].

    `first` has the number of each molecule's first atom.
    """
    of = first[np.repeat(np.arange(len(bonds)), lengths(bonds))] - 1
    left, right, kind, aromatic = (bonds.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("a1", "a2", "bond_type", "aromatic"))
    symbol = np.where(aromatic | ~np.isin(kind, (1, 2, 3)), 3, kind - 1)
    own, other = np.concatenate([of + left, of + right]), np.concatenate([of + right, of + left])
    order = np.argsort(own, kind="stable")
    return np.searchsorted(own[order], np.arange(atoms + 1)), other[order], np.tile(symbol, 2)[order]


def lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def paths(names: np.ndarray, labels: np.ndarray, starts: np.ndarray, neighbour: np.ndarray, symbol: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """An atom and the key of every path of 0 to `depth` bonds, each path once; `labels` are places in `names`."""
    atom = np.arange(len(labels))
    walk, reads, ahead, back = [atom], labels, names, names
    found = [(atom, names[labels])]
    for k in range(1, depth + 1):
        bonds = starts[walk[-1] + 1] - starts[walk[-1]]
        grown = np.repeat(np.arange(len(bonds)), bonds)
        step = runs(starts[walk[-1]], bonds)
        new = neighbour[step]
        # A path counts from its smaller end; from the larger one it is only needed to grow.
        free = new > walk[0][grown] if k == depth else np.ones(len(new), bool)
        for before in walk[:-1]:
            free &= new != before[grown]
        grown, step, new = grown[free], step[free], new[free]
        reads, kinds = pd.factorize((reads[grown] * len(SYMBOLS) + symbol[step]) * len(names) + labels[new])
        before, label = np.divmod(kinds, len(names))
        before, bond = np.divmod(before, len(SYMBOLS))
        ahead, back = ahead[before] + SYMBOLS[bond] + names[label], names[label] + SYMBOLS[bond] + back[before]
        walk = [*(column[grown] for column in walk), new]
        counted = walk[0] < new
        found.append((new[counted], np.where(ahead < back, ahead, back)[reads[counted]]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def counted(labels: pa.ListArray, bonds: pa.ListArray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys of each molecule, key, count), in the order of the molecules and then of the keys."""
    sizes = lengths(labels)
    own = np.repeat(np.arange(len(sizes)), sizes)
    codes, names = pd.factorize(labels.flatten().to_numpy(zero_copy_only=False))
    atom, key = paths(names, codes, *around(bonds, np.cumsum(sizes) - sizes, len(own)), depth)
    place, keys = pd.factorize(key, sort=True)
    pairs, count = np.unique(own[atom] * max(len(keys), 1) + place, return_counts=True)
    molecule, place = np.divmod(pairs, max(len(keys), 1))
    return np.bincount(molecule, minlength=len(sizes)), keys[place], count


@cache
def path_counts(depth: int):
    """A function of atom labels and bonds that maps each path key to its number of paths, in the order of the keys."""

    @F.arrow_udf("map<string,double>")
    def count(labels: pa.Array, bonds: pa.Array) -> pa.Array:
        part = np.cumsum(lengths(labels)) // ATOMS
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(labels)]
        parts = [counted(labels[a:b], bonds[a:b], depth) for a, b in zip(edges, edges[1:]) if a < b]
        sizes, keys, counts = map(np.concatenate, zip(*parts, strict=True)) if parts else (np.empty(0, int),) * 3
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pa.MapArray.from_arrays(ends, pa.array(keys, pa.string()), pa.array(counts, pa.float64()), mask=labels.is_null())

    return count
