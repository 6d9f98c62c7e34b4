"""Molecular descriptors as Spark column expressions over the ``mol`` column.

Each descriptor is computed inside its row from a shared graph view (labels and
adjacency lists), so appending descriptors to a table adds projections only and
no shuffle.  Linear paths, circular environments and pharmacophore pairs are counted
in Arrow batches (``walks.py``, ``neighbourhoods.py``), or by expressions where no
Python worker may run.  The definitions:

* DFS (linear paths): every simple path of 0 to ``depth`` bonds, counted once per
  direction pair; its key alternates atom labels and bond symbols and is the
  smaller of the two reading directions in byte order.
* ECFC / ECFP (circular environments): round 0 hashes the atom label; round r
  hashes r, the atom's previous identifier and the sorted (bond symbol, neighbour
  identifier) pairs.  All round-0 identifiers are emitted; later rounds emit one
  identifier per distinct non-empty covered bond set, from its lowest round, then
  lowest identifier.  ECFC counts the emitted identifiers, ECFP lists them once.
* CATS2D / SHED (pharmacophore pairs): atoms get types A, D, L, N, P; every pair of
  typed atoms in one fragment adds 1 per type combination at its shortest
  distance.  CATS2D counts (pair, distance) up to ``depth``; SHED gives the base-2
  entropy of each pair's distance distribution.
* PUBCHEM (substructure keys): bits of a key table whose count reaches the key's minimum.
  A key counts atoms of an element (``N``), bonded pairs (``C-O``), paths (``C-C=O``),
  atoms with given neighbours (``neighbours``: ``C(=O)(-H)``, or ``C(~O)(~H)`` for any
  bonds), or rings: by size (``ring_size``: ``6``), by their bonds and elements
  (``ring_kind``: ``6 aromatic nitrogen``) or atom by atom with what hangs on them
  (``ring``: ``C(-C):C(-C):C:C:C:C:`` for two neighbouring methyl groups).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molspark.functions.sql import barrier, bind, count_entries, count_map
from molspark.operators.neighbourhoods import environment_counts, molecule_views, pair_counts
from molspark.operators.walks import path_counts

V = "__ms_v"  # graph view column
ELEMENT_SYMBOL = "ELEMENT_SYMBOL"
DAYLIGHT_INVARIANT_RING = "DAYLIGHT_INVARIANT_RING"
ALGORITHMS = ("ECFC", "ECFP", "DFS", "CATS2D", "SHED", "PUBCHEM")
ENCODINGS = {
    "ECFC": ("counts", "strings"),
    "ECFP": ("counts", "strings"),
    "DFS": ("counts", "strings"),
    "CATS2D": ("values",),
    "SHED": ("values",),
    "PUBCHEM": ("bits",),
}
PHARMACOPHORE_TYPES = ("A", "D", "L", "N", "P")


@dataclass(frozen=True)
class Descriptor:
    """One output column: algorithm, atom labelling, search depth and encoding.

    ``max_atoms`` makes the column NULL for molecules with more heavy atoms; the
    row and its other columns are unaffected.
    """

    name: str
    algorithm: str
    atom_label: str | None = ELEMENT_SYMBOL
    depth: int | None = None
    encoding: str = "counts"
    max_atoms: int | None = None

    def problem(self) -> str | None:
        """Why this definition cannot be computed, or None when it is valid."""
        if self.algorithm not in ALGORITHMS:
            return f"unknown algorithm {self.algorithm!r}"
        if self.encoding not in ENCODINGS[self.algorithm]:
            return f"encoding {self.encoding!r} does not suit {self.algorithm}"
        if self.algorithm in ("ECFC", "ECFP", "DFS"):
            if self.atom_label not in (ELEMENT_SYMBOL, DAYLIGHT_INVARIANT_RING):
                return f"unknown atom label {self.atom_label!r}"
        if self.needs_depth() and self.depth is not None and self.depth < 0:
            return "depth must not be negative"
        return None

    def needs_depth(self) -> bool:
        """Whether the descriptor is undefined, and so NULL, without a depth."""
        return self.algorithm in ("ECFC", "ECFP", "DFS", "CATS2D")


SPARSE = (
    Descriptor("ECFC4", "ECFC", DAYLIGHT_INVARIANT_RING, 2, "counts"),
    Descriptor("DFS8", "DFS", ELEMENT_SYMBOL, 8, "counts"),
    Descriptor("ECFC6", "ECFC", ELEMENT_SYMBOL, 3, "counts"),
)
SEMISPARSE = (
    Descriptor("PubChem", "PUBCHEM", None, None, "bits"),
    Descriptor("CATS2D", "CATS2D", ELEMENT_SYMBOL, 9, "values"),
    Descriptor("SHED", "SHED", ELEMENT_SYMBOL, None, "values"),
)
PRESETS = {"sparse": SPARSE, "semisparse": SEMISPARSE}


# ---------------------------------------------------------------- graph view

_SYM = (
    "CASE WHEN b.aromatic THEN ':' WHEN b.bond_type = 1 THEN '-' WHEN b.bond_type = 2 THEN '=' "
    "WHEN b.bond_type = 3 THEN '#' ELSE ':' END"
)
_ORD = "CASE WHEN b.aromatic OR b.bond_type = 4 THEN 1.5D ELSE cast(b.bond_type AS double) END"


def view_expr(mol: str = "mol") -> str:
    """Labels and adjacency of ``mol``: the shared input of every descriptor."""
    adj = (
        f"transform({mol}.atoms, a -> filter(transform({mol}.bonds, (b, j) -> CASE "
        f"WHEN b.a1 = a.idx THEN named_struct('nb', b.a2, 'bi', j, 'sym', {_SYM}, 'ord', {_ORD}, 't', b.bond_type) "
        f"WHEN b.a2 = a.idx THEN named_struct('nb', b.a1, 'bi', j, 'sym', {_SYM}, 'ord', {_ORD}, 't', b.bond_type) "
        "END), x -> x IS NOT NULL))"
    )
    inv = (
        f"transform({mol}.atoms, (a, i) -> concat_ws('.', a.element, cast(size(adj_[i]) AS string), "
        "cast(cast(floor(aggregate(adj_[i], 0D, (s, e) -> s + e.ord)) AS int) AS string), "
        "cast(a.isotope AS string), cast(a.charge AS string), cast(a.h_count AS string), "
        "IF(a.in_ring, '1', '0')))"
    )
    body = (
        f"named_struct('n', size({mol}.atoms), 'adj', adj_, "
        f"'el', transform({mol}.atoms, a -> a.element), 'inv', {inv}, "
        f"'h', transform({mol}.atoms, a -> a.h_count), 'chg', transform({mol}.atoms, a -> a.charge), "
        f"'iso', transform({mol}.atoms, a -> a.isotope), "
        f"'ring', transform({mol}.atoms, a -> a.in_ring), "
        f"'bring', transform({mol}.bonds, b -> b.in_ring))"
    )
    return f"CASE WHEN {mol} IS NOT NULL THEN {bind(adj, 'adj_', body)} END"


def with_view(df: DataFrame, mol: str = "mol", expressions_only: bool = False) -> DataFrame:
    return barrier(df.withColumn(V, F.expr(view_expr(mol)) if expressions_only else molecule_views()(F.col(mol))))


def with_elements(df: DataFrame, mol: str = "mol") -> DataFrame:
    """The part of the graph view that linear paths between element symbols and pharmacophore pairs read."""
    return barrier(df.withColumn(V, F.expr(f"CASE WHEN {mol} IS NOT NULL THEN named_struct('n', size({mol}.atoms), 'el', {mol}.atoms.element) END")))


def _labels(atom_label: str | None) -> str:
    return f"{V}.inv" if atom_label == DAYLIGHT_INVARIANT_RING else f"{V}.el"


# ---------------------------------------------------------------- linear paths


def path_keys_expr(atom_label: str | None, depth: int) -> str:
    """Every path key of 0 to ``depth`` bonds, one element per path (repeats kept)."""
    lab = _labels(atom_label)
    if depth <= 0:
        return lab
    start = f"transform({lab}, (l, i) -> named_struct('p', array(i + 1), 'f', l, 'r', l))"
    # A path counts from its smaller end; from the larger one it is only needed to grow, so not in the last step.
    extend = (
        f"flatten(transform(s.cur, q -> transform(filter({V}.adj[element_at(q.p, -1) - 1], "
        f"e -> (k < {depth} OR e.nb > q.p[0]) AND NOT array_contains(q.p, e.nb)), e -> named_struct('p', concat(q.p, array(e.nb)), "
        f"'f', concat(q.f, e.sym, {lab}[e.nb - 1]), 'r', concat({lab}[e.nb - 1], e.sym, q.r)))))"
    )
    step = bind(
        extend,
        "nx_",
        "named_struct('cur', nx_, 'keys', concat(s.keys, transform(filter(nx_, "
        "q -> q.p[0] < element_at(q.p, -1)), q -> least(q.f, q.r))))",
    )
    state_type = "struct<cur:array<struct<p:array<int>,f:string,r:string>>,keys:array<string>>"
    return (
        f"aggregate(sequence(1, {depth}), CAST(named_struct('cur', {start}, 'keys', {lab}) AS {state_type}), "
        f"(s, k) -> CASE WHEN size(s.cur) = 0 THEN s ELSE {step} END, s -> s.keys)"
    )


# ---------------------------------------------------------------- circular environments


def circular_ids_expr(atom_label: str | None, depth: int) -> str:
    """Emitted circular identifiers (bigint), repeats kept."""
    lab = _labels(atom_label)
    ids0 = f"transform({lab}, l -> xxhash64('round0', l))"
    if depth <= 0:
        return ids0
    new_ids = (
        f"transform(s.ids, (x, i) -> xxhash64(r, x, sort_array(transform({V}.adj[i], "
        "e -> named_struct('s', e.sym, 'id', s.ids[e.nb - 1])))))"
    )
    grow = (
        f"transform(s.nbh, nh -> array_distinct(concat(nh, flatten(transform(nh, "
        f"x -> transform({V}.adj[x - 1], e -> e.nb))))))"
    )
    cands = (
        "filter(transform(s.nbh, (nh, i) -> named_struct('bs', sort_array(array_distinct(flatten("
        f"transform(nh, x -> transform({V}.adj[x - 1], e -> e.bi))))), 'r', r, 'id', nid_[i])), "
        "c -> size(c.bs) > 0)"
    )
    step = bind(
        new_ids,
        "nid_",
        f"named_struct('ids', nid_, 'nbh', {grow}, 'cand', concat(s.cand, {cands}))",
    )
    state_type = "struct<ids:array<bigint>,nbh:array<array<int>>,cand:array<struct<bs:array<int>,r:int,id:bigint>>>"
    init = f"CAST(named_struct('ids', ids0_, 'nbh', transform({lab}, (l, i) -> array(i + 1)), 'cand', array()) AS {state_type})"
    final = bind(
        "sort_array(s.cand)",
        "srt_",
        "concat(ids0_, transform(filter(srt_, (c, i) -> i = 0 OR srt_[i - 1].bs <> c.bs), c -> c.id))",
    )
    body = f"aggregate(sequence(1, {depth}), {init}, (s, r) -> {step}, s -> {final})"
    return bind(ids0, "ids0_", body)


def circular_rounds_expr(atom_label: str | None, depth: int) -> str:
    """The identifier of each atom in every round, one array for a round."""
    ids0 = f"array(transform({_labels(atom_label)}, l -> xxhash64('round0', l)))"
    if depth <= 0:
        return ids0
    new_ids = (
        f"transform(ids_, (x, i) -> xxhash64(r, x, sort_array(transform({V}.adj[i], "
        "e -> named_struct('s', e.sym, 'id', ids_[e.nb - 1])))))"
    )
    step = bind("element_at(s, -1)", "ids_", f"concat(s, array({new_ids}))")
    return f"aggregate(sequence(1, {depth}), CAST({ids0} AS array<array<bigint>>), (s, r) -> {step})"


def format_id(x: str) -> str:
    return f"lpad(lower(hex({x})), 16, '0')"


# ---------------------------------------------------------------- pharmacophore pairs


def pharmacophore_types_expr() -> str:
    """Per atom, its sorted pharmacophore types (A, D, L, N, P; several or none)."""
    el, h, chg, adj = f"{V}.el[i]", f"{V}.h[i]", f"{V}.chg[i]", f"{V}.adj[i]"
    nel = f"{V}.el[e.nb - 1]"
    acid = (
        f"exists({adj}, e -> {nel} = 'O' AND {V}.h[e.nb - 1] > 0 AND "
        f"exists({adj}, f -> f.t = 2 AND {V}.el[f.nb - 1] = 'O' AND f.nb <> e.nb))"
    )
    return (
        f"transform({V}.el, (x, i) -> filter(array("
        f"IF({el} = 'O' OR ({el} = 'N' AND {h} = 0), 'A', NULL), "
        f"IF(({el} = 'O' AND {h} > 0) OR ({el} = 'N' AND {h} IN (1, 2)), 'D', NULL), "
        f"IF({el} IN ('Cl', 'Br', 'I') OR ({el} = 'S' AND size({adj}) = 2 AND forall({adj}, e -> {nel} = 'C')) "
        f"OR ({el} = 'C' AND size({adj}) >= 1 AND forall({adj}, e -> {nel} = 'C')), 'L', NULL), "
        f"IF({chg} < 0 OR ({el} IN ('C', 'S', 'P') AND {acid}), 'N', NULL), "
        f"IF({chg} > 0 OR ({el} = 'N' AND {h} = 2), 'P', NULL)), t -> t IS NOT NULL))"
    )


def pharmacophore_pairs_expr(types: str, max_distance: int | None) -> str:
    """Counted (pair, distance) entries: ``array<struct<k: struct<xy, d>, c: int>>``.

    Distances are shortest paths found by one breadth-first search per typed atom,
    stopped after ``max_distance`` levels when given.
    """
    levels = f"{V}.n" if max_distance is None else f"least({V}.n, {max(max_distance, 1)})"
    self_pairs = (
        f"flatten(transform({types}, ts -> flatten(transform(ts, (x, p) -> "
        "transform(slice(ts, p + 1, size(ts) - p), y -> named_struct('xy', concat(x, y), 'd', 0))))))"
    )
    emit = (
        f"flatten(transform(filter(nx_, y -> y > src AND size({types}[y - 1]) > 0), y -> "
        f"flatten(transform({types}[src - 1], a -> transform({types}[y - 1], b -> "
        "named_struct('xy', concat(least(a, b), greatest(a, b)), 'd', k))))))"
    )
    step = (
        "CASE WHEN size(st.fr) = 0 THEN st ELSE "
        + bind(
            f"array_except(array_distinct(flatten(transform(st.fr, x -> transform({V}.adj[x - 1], e -> e.nb)))), st.vis)",
            "nx_",
            f"named_struct('vis', concat(st.vis, nx_), 'fr', nx_, 'out', concat(st.out, {emit}))",
        )
        + " END"
    )
    state_type = "struct<vis:array<int>,fr:array<int>,out:array<struct<xy:string,d:int>>>"
    per_source = (
        f"aggregate(sequence(1, greatest({levels}, 1)), CAST(named_struct('vis', array(src), 'fr', array(src), "
        f"'out', array()) AS {state_type}), (st, k) -> {step}, st -> st.out)"
    )
    sources = f"filter(sequence(1, greatest({V}.n, 1)), src -> src <= {V}.n AND size({types}[src - 1]) > 0)"
    pairs = f"concat({self_pairs}, flatten(transform({sources}, src -> {per_source})))"
    return count_entries(pairs)


def cats2d_expr(pairs: str, depth: int) -> str:
    return (
        f"map_from_entries(transform(filter({pairs}, e -> e.k.d <= {depth}), "
        "e -> named_struct('k', concat(e.k.xy, '-', cast(e.k.d AS string)), 'v', cast(e.c AS double))))"
    )


def shed_expr(pairs: str) -> str:
    entropy = bind(
        "aggregate(filter(se_, e -> e.k.xy = p), 0, (a, e) -> a + e.c)",
        "tot_",
        "-aggregate(filter(se_, e -> e.k.xy = p), 0D, (a, e) -> a + (e.c / tot_) * log2(e.c / tot_))",
    )
    body = (
        "map_from_entries(filter(transform(array_distinct(transform(se_, e -> e.k.xy)), "
        f"p -> named_struct('k', p, 'v', {entropy})), x -> x.v <> 0))"
    )
    return bind(f"filter({pairs}, e -> e.k.d >= 1)", "se_", body)


# ---------------------------------------------------------------- substructure keys


def cycles_expr(max_size: int) -> str:
    """Simple cycles of 3 to ``max_size`` atoms over ring bonds, each an array of atom numbers in ring order.

    A cycle is grown from its smallest atom through larger ones only, and kept in the
    direction whose second atom is smaller than its last, so each is found once.
    """
    if max_size < 3:
        return "cast(array() AS array<array<int>>)"
    start = f"transform(filter(sequence(1, greatest({V}.n, 1)), x -> x <= {V}.n AND {V}.ring[x - 1]), x -> array(x))"
    extend = (
        f"flatten(transform(s.cur, q -> transform(filter({V}.adj[element_at(q, -1) - 1], "
        f"e -> {V}.bring[e.bi] AND e.nb > q[0] AND NOT array_contains(q, e.nb)), e -> concat(q, array(e.nb)))))"
    )
    closes = (
        "filter(nx_, q -> size(q) >= 3 AND q[1] < element_at(q, -1) AND "
        f"exists({V}.adj[element_at(q, -1) - 1], e -> e.nb = q[0] AND {V}.bring[e.bi]))"
    )
    step = bind(extend, "nx_", f"named_struct('cur', nx_, 'found', concat(s.found, {closes}))")
    state_type = "struct<cur:array<array<int>>,found:array<array<int>>>"
    return (
        f"aggregate(sequence(1, {max_size - 1}), CAST(named_struct('cur', {start}, 'found', array()) AS {state_type}), "
        f"(s, k) -> CASE WHEN size(s.cur) = 0 THEN s ELSE {step} END, s -> s.found)"
    )


def ring_patterns_expr(cycles: str) -> str:
    """One string per cycle: its atoms in order, each with its neighbours outside the ring and the bond to the next atom.

    Of the readings from every atom in both directions it is the least in byte order, so numbering never matters.
    """
    outside = (
        f"array_join(sort_array(transform(filter({V}.adj[x - 1], e -> NOT array_contains(q, e.nb)), "
        f"e -> concat('(', e.sym, {V}.el[e.nb - 1], ')'))), '')"
    )
    units = (
        f"transform(q, (x, i) -> named_struct('atom', concat({V}.el[x - 1], {outside}), "
        f"'bond', filter({V}.adj[x - 1], e -> e.nb = q[(i + 1) % size(q)])[0].sym))"
    )
    ahead = "transform(un_, u -> concat(u.atom, u.bond))"
    back = "reverse(transform(un_, (u, i) -> concat(u.atom, un_[(i + size(un_) - 1) % size(un_)].bond)))"
    readings = (
        "flatten(transform(sequence(1, size(un_)), k -> transform(array(ah_, ba_), "
        "r -> array_join(slice(concat(r, r), k, size(un_)), ''))))"
    )
    return f"transform({cycles}, q -> {bind(units, 'un_', bind(ahead, 'ah_', bind(back, 'ba_', f'array_min({readings})')))})"


def ring_kinds_expr(cycles: str) -> str:
    """For each cycle, its size with its bonds (aromatic, saturated or unsaturated) and its atoms.

    Atoms are carbon if all are, else hetero; a ring with nitrogen is listed as nitrogen too.
    """
    bonds = f"transform(q, (x, i) -> filter({V}.adj[x - 1], e -> e.nb = q[(i + 1) % size(q)])[0].sym)"
    elements = f"transform(q, x -> {V}.el[x - 1])"
    bond_kind = "CASE WHEN forall(bo_, b -> b = ':') THEN 'aromatic' WHEN forall(bo_, b -> b = '-') THEN 'saturated' ELSE 'unsaturated' END"
    atom_kinds = "CASE WHEN forall(at_, a -> a = 'C') THEN array('carbon') WHEN array_contains(at_, 'N') THEN array('nitrogen', 'hetero') ELSE array('hetero') END"
    kinds = bind(bonds, "bo_", bind(elements, "at_", f"transform({atom_kinds}, a -> concat_ws(' ', cast(size(q) AS string), {bond_kind}, a))"))
    return f"flatten(transform({cycles}, q -> {kinds}))"


def neighbour_patterns_expr(most: int = 4) -> str:
    """For each atom, every pattern of one to ``most`` of its neighbours once: with bond symbols, and with ``~`` for any bond.

    Hydrogens are neighbours by a single bond. Each pattern neighbour stands for a different atom.
    """

    def patterns(bond: str, hydrogen: str) -> str:
        around = f"sort_array(concat(transform({V}.adj[i], e -> concat('(', {bond}, {V}.el[e.nb - 1], ')')), array_repeat('({hydrogen}H)', {V}.h[i])))"
        grown = f"transform(filter(s, x -> x.n < {most}), x -> named_struct('n', x.n + 1, 'p', concat(x.p, t)))"
        start = "CAST(array(named_struct('n', 0, 'p', '')) AS array<struct<n:int,p:string>>)"
        return f"aggregate({around}, {start}, (s, t) -> array_distinct(concat(s, {grown})), s -> transform(filter(s, x -> x.n > 0), x -> concat({V}.el[i], x.p)))"

    return f"flatten(transform({V}.el, (own, i) -> concat({patterns('e.sym', '-')}, {patterns(repr('~'), '~')})))"


#: Kinds of substructure key that need the molecule's cycles, and how their tokens are found.
RING_KEYS = {
    "ring_size": lambda cycles: f"transform({cycles}, q -> cast(size(q) AS string))",
    "ring": ring_patterns_expr,
    "ring_kind": ring_kinds_expr,
}
KEY_KINDS = ("element", "bond_pair", "path", "neighbours", *RING_KEYS)


def key_counts_expr(path_counts: str, cycles: str, kinds: set[str]) -> str:
    """Map of ``kind|token`` to count for the ``kinds`` of substructure key that a key table has."""
    elements = f"transform({count_entries(f'{V}.el')}, e -> named_struct('k', concat('element|', e.k), 'c', e.c))"
    hydrogens = f"array(named_struct('k', 'element|H', 'c', aggregate({V}.h, 0, (a, x) -> a + x)))"
    found = {kind: tokens(cycles) for kind, tokens in RING_KEYS.items()} | {"neighbours": neighbour_patterns_expr()}
    more = [f"transform({count_entries(tokens)}, e -> named_struct('k', concat('{kind}|', e.k), 'c', e.c))" for kind, tokens in found.items() if kind in kinds]
    bond_pairs = (
        f"concat(flatten(transform({V}.adj, (es, i) -> transform(filter(es, e -> e.nb > i + 1), "
        f"e -> concat('bond_pair|', least({V}.el[i], {V}.el[e.nb - 1]), '-', greatest({V}.el[i], {V}.el[e.nb - 1]))))), "
        f"flatten(transform({V}.el, (x, i) -> array_repeat(concat('bond_pair|', least(x, 'H'), '-', greatest(x, 'H')), {V}.h[i]))))"
    )
    bonds = f"transform({count_entries(bond_pairs)}, e -> named_struct('k', e.k, 'c', e.c))"
    paths = f"transform(map_entries({path_counts}), e -> named_struct('k', concat('path|', e.key), 'c', cast(e.value AS int)))"
    elements = f"filter({elements}, e -> e.k <> 'element|H')"
    return f"map_from_entries(concat({', '.join([elements, hydrogens, bonds, paths, *more])}))"


#: Published PubChem keys 0 to 48: counts that each element has to reach, in the order of the bits.
ELEMENT_KEYS = {
    "H": (4, 8, 16, 32), "Li": (1, 2), "B": (1, 2, 4), "C": (2, 4, 8, 16, 32), "N": (1, 2, 4, 8), "O": (1, 2, 4, 8, 16),
    "F": (1, 2, 4), "Na": (1, 2), "Si": (1, 2), "P": (1, 2, 4), "S": (1, 2, 4, 8), "Cl": (1, 2, 4, 8), "K": (1, 2),
    "Br": (1, 2, 4), "I": (1, 2, 4),
}
#: Published PubChem keys for bonded elements.
BOND_KEYS = {
    283: "C-H", 284: "C-C", 285: "C-N", 286: "C-O", 287: "C-F", 293: "C-S", 294: "C-Cl", 299: "H-N", 300: "N-N", 301: "N-O",
    308: "H-O", 309: "O-O",
}
#: The key table used where the caller has none. It covers these 61 of the 881 published keys; no other bit is ever set.
DEFAULT_KEYS = [
    *((bit, "element", *key) for bit, key in enumerate((element, least) for element, counts in ELEMENT_KEYS.items() for least in counts)),
    *((bit, "bond_pair", pair, 1) for bit, pair in BOND_KEYS.items()),
]


def reverse_path_token(token: str) -> str:
    """The same path read from the other end, keeping multi-letter symbols whole."""
    atoms, bonds, cur = [], [], ""
    for ch in token:
        if ch in "-=#:":
            atoms.append(cur)
            bonds.append(ch)
            cur = ""
        else:
            cur += ch
    atoms.append(cur)
    out = atoms[-1]
    for a, b in zip(reversed(atoms[:-1]), reversed(bonds)):
        out += b + a
    return out


def canonical_neighbours(token: str) -> str:
    """A neighbour pattern with its neighbours in byte order."""
    centre, _, _ = token.partition("(")
    return centre + "".join(sorted(re.findall(r"\([^)]*\)", token), key=str.encode))


def canonical_ring(token: str) -> str:
    """A ring pattern read from the atom and in the direction that give the least string."""
    units = [(canonical_neighbours(atom), bond) for atom, bond in re.findall(r"([^-=#:()]+(?:\([^)]*\))*)([-=#:])", token)]
    ahead = [atom + bond for atom, bond in units]
    back = [atom + units[i - 1][1] for i, (atom, _) in enumerate(units)][::-1]
    return min(("".join(way[k:] + way[:k]) for way in (ahead, back) for k in range(len(way))), key=str.encode, default=token)


def canonical_key(kind: str, token: str) -> str:
    """``kind|token`` with path tokens in the direction used by path keys, bonded pairs with
    their symbols in sorted order, and neighbour and ring patterns as they are found."""
    if kind in ("neighbours", "ring"):
        token = {"neighbours": canonical_neighbours, "ring": canonical_ring}[kind](token)
    if kind == "path":
        rev = reverse_path_token(token)
        token = min(token.encode("utf-8"), rev.encode("utf-8")).decode("utf-8")
    elif kind == "bond_pair" and "-" in token:
        a, b = token.split("-", 1)
        token = f"{min(a, b)}-{max(a, b)}"
    return f"{kind}|{token}"


def key_table_literal(keys: list[tuple[int, str, str, int]]) -> str:
    """The key table as an array literal of ``struct<bit, key, min_count>``."""
    known = [(bit, canonical_key(kind, token), mc) for bit, kind, token, mc in keys
             if kind in KEY_KINDS]
    if not known:
        return "cast(array() AS array<struct<bit:int,key:string,min_count:int>>)"
    items = ", ".join(
        "named_struct('bit', {0}, 'key', '{1}', 'min_count', {2})".format(
            int(bit), key.replace("\\", "\\\\").replace("'", "\\'"), int(mc))
        for bit, key, mc in known
    )
    return f"array({items})"


def key_path_depth(keys: list[tuple[int, str, str, int]]) -> int:
    depth = 0
    for _, kind, token, _ in keys:
        if kind == "path":
            depth = max(depth, sum(token.count(c) for c in "-=#:"))
    return min(depth, 8)


def key_ring_max(keys: list[tuple[int, str, str, int]]) -> int:
    """Atoms of the largest ring that a key asks for."""
    sizes = [int(t.split()[0]) for _, kind, t, _ in keys if kind in ("ring_size", "ring_kind") and t.split() and t.split()[0].isdigit()]
    patterns = [len(re.findall(r"[-=#:](?![^(]*\))", t)) for _, kind, t, _ in keys if kind == "ring"]
    return max(sizes + patterns, default=0)


def key_bits_expr(counts: str, key_literal: str) -> str:
    return bind(
        counts,
        "kc_",
        f"sort_array(transform(filter({key_literal}, k -> coalesce(kc_[k.key], 0) >= k.min_count), k -> k.bit))",
    )


# ---------------------------------------------------------------- appending columns


def _encode(d: Descriptor, raw: str) -> str:
    if d.algorithm == "ECFP":
        return f"transform_values({raw}, (k, v) -> 1D)" if d.encoding == "counts" else f"map_keys({raw})"
    if d.encoding == "counts":
        return raw
    return f"flatten(transform(map_entries({raw}), e -> array_repeat(e.key, cast(e.value AS int))))"


def with_descriptors(
    df: DataFrame,
    descriptors,
    keys: list[tuple[int, str, str, int]] | None = None,
    mol: str = "mol",
    expressions_only: bool = False,
) -> DataFrame:
    """Append one column per descriptor, computed from ``mol``, in the given order.

    Shared intermediates (path counts, circular identifiers, pharmacophore pairs) are
    computed once per row and dropped again.  A descriptor is NULL where ``mol`` is
    NULL or the molecule exceeds the descriptor's ``max_atoms``.
    ``keys`` is the substructure key table as (bit, kind, token, min_count) rows.
    With ``expressions_only`` no Python worker is used; the columns are the same, but
    take about ten times as long.
    """
    descriptors = list(descriptors)
    for d in descriptors:
        problem = d.problem()
        if problem:
            raise ValueError(f"descriptor {d.name}: {problem}")
    requested = descriptors
    descriptors = [d for d in requested if d.depth is not None or not d.needs_depth()]
    plain = all(d.algorithm in ("CATS2D", "SHED") or d.algorithm == "DFS" and d.atom_label != DAYLIGHT_INVARIANT_RING for d in descriptors)
    out = with_elements(df, mol) if plain and not expressions_only else with_view(df, mol, expressions_only)
    work: list[str] = [V]
    raw_cols: dict[tuple, str] = {}

    def raw(kind: tuple, expr: str | Column) -> str:
        if kind not in raw_cols:
            name = f"__ms_raw{len(raw_cols)}"
            raw_cols[kind] = name
            nonlocal out
            out = out.withColumn(name, F.expr(f"CASE WHEN {V} IS NOT NULL THEN {expr} END") if isinstance(expr, str) else expr)
            work.append(name)
        return raw_cols[kind]

    def paths_of(label: str, depth: int) -> str:
        if expressions_only:
            return raw(("DFS", label, depth), count_map(path_keys_expr(label, depth)))
        return raw(("DFS", label, depth), path_counts(max(depth, 0))(F.col(_labels(label)), F.col(f"{mol}.bonds")))

    def environments_of(label: str, depth: int) -> str:
        if expressions_only:
            ids = f"transform({circular_ids_expr(label, depth)}, x -> {format_id('x')})"
            return raw(("CIRC", label, depth), count_map(ids))
        return raw(("CIRC", label, depth), environment_counts(max(depth, 0))(F.col(raw_cols["ROUNDS", label, depth]), F.col(f"{mol}.bonds")))

    def label_of(d: Descriptor) -> str:
        return d.atom_label if d.atom_label == DAYLIGHT_INVARIANT_RING else ELEMENT_SYMBOL

    pharm = [d for d in descriptors if d.algorithm in ("CATS2D", "SHED")]
    pairs_col = None
    if pharm and expressions_only:
        raw(("types",), pharmacophore_types_expr())
    if not expressions_only:
        for d in descriptors:
            if d.algorithm in ("ECFC", "ECFP"):
                raw(("ROUNDS", label_of(d), d.depth), circular_rounds_expr(label_of(d), d.depth))
        # What Python workers take is computed once, below this line, however many columns read their results.
        out = barrier(out)
    if pharm:
        max_d = None if any(d.algorithm == "SHED" for d in pharm) else max(d.depth for d in pharm)
        max_d = max_d if max_d is None else max(max_d, 1)
        pairs = pharmacophore_pairs_expr(raw_cols["types",], max_d) if expressions_only else pair_counts(max_d)(F.col(mol))
        pairs_col = raw(("pairs", max_d), pairs)

    key_lit = None
    counts_col = None
    if any(d.algorithm == "PUBCHEM" for d in descriptors):
        rows = list(keys or [])
        key_lit = key_table_literal(rows)
        pdepth = key_path_depth(rows)
        # paths that another column needs anyway serve here too, but never those of more than 8 bonds
        pdepth = max([pdepth, *(d.depth for d in descriptors if d.algorithm == "DFS"
                                and d.atom_label != DAYLIGHT_INVARIANT_RING and d.depth <= 8)])
        paths = paths_of(ELEMENT_SYMBOL, pdepth)
        rings = raw(("rings", key_ring_max(rows)), cycles_expr(key_ring_max(rows)))
        counts_col = raw(("keycounts",), key_counts_expr(paths, rings, {kind for _, kind, _, _ in rows}))

    exprs = []
    for d in descriptors:
        label = label_of(d)
        if d.algorithm == "DFS":
            e = _encode(d, paths_of(label, d.depth))
        elif d.algorithm in ("ECFC", "ECFP"):
            e = _encode(d, environments_of(label, d.depth))
        elif d.algorithm == "CATS2D":
            e = cats2d_expr(pairs_col, d.depth)
        elif d.algorithm == "SHED":
            e = shed_expr(pairs_col)
        else:
            e = key_bits_expr(counts_col, key_lit)
        cond = f"{V} IS NOT NULL"
        if d.max_atoms is not None:
            cond += f" AND {V}.n <= {int(d.max_atoms)}"
        exprs.append(F.expr(f"CASE WHEN {cond} THEN {e} END").alias(d.name))
    made = dict(zip((d.name for d in descriptors), exprs))
    columns = [made.get(d.name, F.lit(None).cast(descriptor_column_types(d)).alias(d.name)) for d in requested]
    return barrier(out.select("*", *columns).drop(*work))


def descriptor_column_types(d: Descriptor) -> str:
    if d.encoding == "bits":
        return "array<int>"
    if d.encoding == "strings":
        return "array<string>"
    return "map<string,double>"
