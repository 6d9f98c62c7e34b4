"""Molfile text to a molecule graph.

Molfiles are read in Arrow batches (``reading.py``), or by built-in array functions
(``transform``, ``filter``, ``aggregate``) where no Python worker may run; either
way it needs no shuffle and no row id.  Each stage of expressions is its own
projection; Catalyst keeps a stage separate whenever merging it would evaluate
an expensive expression twice, so the parse is done once per row however many
descriptors read it.

The result is the ``mol`` column::

    mol: struct<
      atoms: array<struct<idx:int, element:string, charge:int, isotope:int,
                          h_count:int, in_ring:boolean>>,
      bonds: array<struct<a1:int, a2:int, bond_type:int, aromatic:boolean,
                          in_ring:boolean>>>

``mol`` is NULL when the first molfile cannot be read; ``mol_reason`` then
names the first problem found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molspark.functions.sql import barrier, bind, nonempty_sequence
from molspark.operators.reading import molecule_graphs, molfile_problems

P = "__ms_"  # prefix of the working columns this module adds and drops

MOL_TYPE = (
    "struct<atoms:array<struct<idx:int,element:string,charge:int,isotope:int,"
    "h_count:int,in_ring:boolean>>,bonds:array<struct<a1:int,a2:int,bond_type:int,"
    "aromatic:boolean,in_ring:boolean>>>"
)

# Charge codes of the V2000 atom block: 1, 2, 3 mean +3, +2, +1; 5, 6, 7 mean -1, -2, -3.
_CHARGE_CODE = (
    "CASE try_cast(trim(substr(l, 37, 3)) AS INT) WHEN 1 THEN 3 WHEN 2 THEN 2 WHEN 3 THEN 1 "
    "WHEN 5 THEN -1 WHEN 6 THEN -2 WHEN 7 THEN -3 ELSE 0 END"
)


def _property_entries(tag: str) -> str:
    """(atom, value) pairs of all ``M  <tag>`` lines of the property block ``pr_``."""
    count = "try_cast(trim(substr(l, 7, 3)) AS INT)"
    return (
        f"flatten(transform(filter(pr_, l -> startswith(l, 'M  {tag}')), l -> "
        f"transform(filter(sequence(0, greatest(coalesce({count}, 0), 1) - 1), k -> k < {count}), "
        "k -> named_struct('a', try_cast(trim(substr(l, 10 + 8 * k, 4)) AS INT), "
        "'v', try_cast(trim(substr(l, 14 + 8 * k, 4)) AS INT)))))"
    )


def _stage_text(df: DataFrame, col: str) -> DataFrame:
    lines = (
        f"transform(split(get({col}, 0), chr(10), -1), "
        "l -> IF(endswith(l, chr(13)), substr(l, 1, length(l) - 1), l))"
    )
    return df.withColumn(P + "lines", F.expr(lines))


def _stage_block(df: DataFrame) -> DataFrame:
    """Header fields, then the raw atom, bond and property blocks when complete."""
    L = P + "lines"
    hdr = (
        f"named_struct('na', try_cast(trim(substr(get({L}, 3), 1, 3)) AS INT), "
        f"'nb', try_cast(trim(substr(get({L}, 3), 4, 3)) AS INT), "
        f"'ver', substr(get({L}, 3), 35, 5))"
    )
    df = df.withColumn(P + "hdr", F.expr(hdr))
    H = P + "hdr"
    complete = (
        f"{L} IS NOT NULL AND size({L}) >= 4 AND {H}.na IS NOT NULL AND {H}.nb IS NOT NULL "
        f"AND {H}.na >= 0 AND {H}.nb >= 0 AND {H}.ver = 'V2000' "
        f"AND size({L}) >= 4 + {H}.na + {H}.nb"
    )
    props = bind(
        f"slice({L}, 5 + {H}.na + {H}.nb, greatest(size({L}), 1))",
        "pa_",
        bind(
            "array_position(transform(pa_, l -> startswith(l, 'M  END')), true)",
            "end_",
            "filter(pa_, (l, i) -> end_ = 0 OR i < end_ - 1)",
        ),
    )
    block = (
        f"CASE WHEN {complete} THEN named_struct("
        f"'atoms', transform(slice({L}, 5, {H}.na), l -> named_struct("
        f"'el', trim(substr(l, 32, 3)), 'chg', {_CHARGE_CODE})), "
        f"'bonds', transform(slice({L}, 5 + {H}.na, {H}.nb), l -> named_struct("
        "'a1', try_cast(trim(substr(l, 1, 3)) AS INT), "
        "'a2', try_cast(trim(substr(l, 4, 3)) AS INT), "
        "'t', try_cast(trim(substr(l, 7, 3)) AS INT))), "
        f"'props', {props}) END"
    )
    return df.withColumn(P + "blk", F.expr(block))


def _missing(col: str) -> Column:
    return F.when(F.col(col).isNull(), F.lit("mol_file is null")).when(F.size(col) == 0, F.lit("mol_file is empty"))


def _stage_reason(df: DataFrame, col: str) -> DataFrame:
    L, H, B = P + "lines", P + "hdr", P + "blk"
    blank = F.regexp_replace(F.get(F.col(col), 0), r"\s", "") == ""
    reason = (
        _missing(col)
        .when(F.get(F.col(col), 0).isNull() | blank, F.lit("first molfile is blank"))
        .when(F.expr(f"size({L}) < 4"), F.lit("no counts line"))
        .when(
            F.expr(f"{H}.na IS NULL OR {H}.nb IS NULL OR {H}.na < 0 OR {H}.nb < 0"),
            F.lit("counts line is not numeric"),
        )
        .when(F.expr(f"{H}.ver <> 'V2000'"), F.lit("not a V2000 connection table"))
        .when(F.expr(f"{B} IS NULL"), F.lit("fewer atom or bond lines than counted"))
        .when(F.expr(f"exists({B}.atoms, a -> a.el = '')"), F.lit("blank element symbol"))
        .when(
            F.expr(
                f"exists({B}.bonds, b -> b.a1 IS NULL OR b.a2 IS NULL OR b.a1 < 1 OR b.a2 < 1 "
                f"OR b.a1 > {H}.na OR b.a2 > {H}.na)"
            ),
            F.lit("bond to an atom outside the atom block"),
        )
        .when(F.expr(f"exists({B}.bonds, b -> b.a1 = b.a2)"), F.lit("bond joins an atom to itself"))
        .when(
            F.expr(
                f"size(array_distinct(transform({B}.bonds, b -> "
                f"named_struct('x', least(b.a1, b.a2), 'y', greatest(b.a1, b.a2))))) < size({B}.bonds)"
            ),
            F.lit("repeated bond"),
        )
        .when(
            F.expr(f"exists({B}.bonds, b -> b.t IS NULL OR b.t < 1 OR b.t > 4)"),
            F.lit("bond type outside 1-4"),
        )
    )
    return df.withColumn(P + "reason", reason)


def _stage_heavy(df: DataFrame) -> DataFrame:
    """Resolve charges and isotopes, fold hydrogens on one heavy atom into it, renumber."""
    B = P + "blk"
    resolved = bind(
        _property_entries("CHG"),
        "chg_",
        bind(
            _property_entries("ISO"),
            "iso_",
            "transform(at_, (a, i) -> named_struct('el', a.el, "
            "'chg', IF(exists(pr_, l -> startswith(l, 'M  CHG')), "
            "coalesce(try_element_at(filter(chg_, e -> e.a = i + 1), -1).v, 0), a.chg), "
            "'iso', coalesce(try_element_at(filter(iso_, e -> e.a = i + 1), -1).v, 0)))",
        ),
    )
    edges = "transform(bd_, b -> named_struct('a1', least(b.a1, b.a2), 'a2', greatest(b.a1, b.a2), 't', b.t))"
    plain = (
        "named_struct('atoms', transform(ra_, a -> named_struct('el', a.el, 'chg', a.chg, "
        f"'iso', a.iso, 'exh', 0)), 'bonds', {edges})"
    )
    drop = (
        "transform(ra_, (a, i) -> a.el = 'H' AND size(filter(bd_, b -> b.a1 = i + 1 OR b.a2 = i + 1)) = 1 "
        "AND ra_[IF(filter(bd_, b -> b.a1 = i + 1 OR b.a2 = i + 1)[0].a1 = i + 1, "
        "filter(bd_, b -> b.a1 = i + 1 OR b.a2 = i + 1)[0].a2, "
        "filter(bd_, b -> b.a1 = i + 1 OR b.a2 = i + 1)[0].a1) - 1].el <> 'H')"
    )
    folded = bind(
        drop,
        "drop_",
        bind(
            "transform(drop_, (d, i) -> IF(d, 0, size(filter(slice(drop_, 1, i + 1), x -> NOT x))))",
            "nidx_",
            "named_struct('atoms', transform(filter(transform(ra_, (a, i) -> named_struct("
            "'el', a.el, 'chg', a.chg, 'iso', a.iso, "
            "'exh', size(filter(bd_, b -> (b.a1 = i + 1 AND drop_[b.a2 - 1]) OR (b.a2 = i + 1 AND drop_[b.a1 - 1]))), "
            "'keep', NOT drop_[i])), x -> x.keep), "
            "x -> named_struct('el', x.el, 'chg', x.chg, 'iso', x.iso, 'exh', x.exh)), "
            "'bonds', transform(filter(bd_, b -> NOT drop_[b.a1 - 1] AND NOT drop_[b.a2 - 1]), "
            "b -> named_struct('a1', least(nidx_[b.a1 - 1], nidx_[b.a2 - 1]), "
            "'a2', greatest(nidx_[b.a1 - 1], nidx_[b.a2 - 1]), 't', b.t)))",
        ),
    )
    body = bind(
        resolved,
        "ra_",
        f"CASE WHEN exists(ra_, a -> a.el = 'H') THEN {folded} ELSE {plain} END",
    )
    expr = (
        f"CASE WHEN {P}reason IS NULL THEN "
        + bind(f"{B}.props", "pr_", bind(f"{B}.atoms", "at_", bind(f"{B}.bonds", "bd_", body)))
        + " END"
    )
    return df.withColumn(P + "heavy", F.expr(expr))


def _stage_adjacency(df: DataFrame) -> DataFrame:
    G = P + "heavy"
    adj = (
        f"transform({G}.atoms, (a, i) -> filter(transform({G}.bonds, (b, j) -> "
        "CASE WHEN b.a1 = i + 1 THEN named_struct('nb', b.a2, 'bi', j, 't', b.t) "
        "WHEN b.a2 = i + 1 THEN named_struct('nb', b.a1, 'bi', j, 't', b.t) END), x -> x IS NOT NULL))"
    )
    return df.withColumn(P + "adj", F.expr(adj))


def _valences(el: str, chg: str) -> str:
    """Allowed valences, lowest first, adjusted for the formal charge."""
    return (
        f"CASE {el} WHEN 'B' THEN array(3 - {chg}) "
        f"WHEN 'C' THEN array(4 - abs({chg})) WHEN 'Si' THEN array(4 - abs({chg})) "
        f"WHEN 'N' THEN array(3 + {chg}) WHEN 'O' THEN array(2 + {chg}) "
        f"WHEN 'P' THEN array(3 + {chg}, 5 + {chg}) "
        f"WHEN 'S' THEN array(2 + {chg}, 4 + {chg}, 6 + {chg}) "
        f"WHEN 'F' THEN array(1 + {chg}) WHEN 'Cl' THEN array(1 + {chg}) "
        f"WHEN 'Br' THEN array(1 + {chg}) WHEN 'I' THEN array(1 + {chg}) "
        "ELSE cast(array() AS array<int>) END"
    )


def _stage_hydrogens(df: DataFrame) -> DataFrame:
    G, ADJ = P + "heavy", P + "adj"
    order_sum = (
        f"aggregate({ADJ}[i], cast(a.exh AS double), (s, e) -> s + "
        "CASE e.t WHEN 1 THEN 1.0D WHEN 2 THEN 2.0D WHEN 3 THEN 3.0D ELSE 1.5D END)"
    )
    per_atom = bind(
        order_sum,
        "osum_",
        bind(
            f"IF(exists({ADJ}[i], e -> e.t = 4), slice({_valences('a.el', 'a.chg')}, 1, 1), "
            f"{_valences('a.el', 'a.chg')})",
            "vals_",
            "a.exh + coalesce(cast(floor(array_min(filter(vals_, v -> v >= osum_)) - osum_) AS INT), 0)",
        ),
    )
    return df.withColumn(P + "hc", F.expr(f"transform({G}.atoms, (a, i) -> {per_atom})"))


def bfs_levels(n: str, adj: str) -> str:
    """Breadth-first levels and component roots of every atom, one search per fragment.

    Returns ``struct<lvl: array<int>, comp: array<int>>``; ``comp`` is the smallest atom
    number of the fragment.  ``adj`` is an array (per atom) of ``struct<nb:int, ...>``.
    """
    init = (
        f"named_struct('lvl', array_repeat(CAST(NULL AS INT), {n}), "
        f"'comp', array_repeat(CAST(NULL AS INT), {n}), "
        "'fr', cast(array() AS array<int>), 'd', 0, 'root', 0)"
    )
    init = f"CAST({init} AS struct<lvl:array<int>,comp:array<int>,fr:array<int>,d:int,root:int>)"
    new_root = bind(
        "CAST(array_position(transform(s.lvl, x -> x IS NULL), true) AS INT)",
        "root_",
        "CASE WHEN root_ = 0 THEN s ELSE named_struct("
        "'lvl', transform(s.lvl, (x, i) -> IF(i + 1 = root_, 0, x)), "
        "'comp', transform(s.comp, (x, i) -> IF(i + 1 = root_, root_, x)), "
        "'fr', array(root_), 'd', 0, 'root', root_) END",
    )
    expand = bind(
        f"filter(array_distinct(flatten(transform(s.fr, x -> transform({adj}[x - 1], e -> e.nb)))), "
        "y -> s.lvl[y - 1] IS NULL)",
        "nx_",
        "named_struct("
        "'lvl', transform(s.lvl, (x, i) -> IF(x IS NULL AND array_contains(nx_, i + 1), s.d + 1, x)), "
        "'comp', transform(s.comp, (x, i) -> IF(x IS NULL AND array_contains(nx_, i + 1), s.root, x)), "
        "'fr', nx_, 'd', s.d + 1, 'root', s.root)",
    )
    step = f"(s, k) -> CASE WHEN size(s.fr) = 0 THEN {new_root} ELSE {expand} END"
    return (
        f"aggregate({nonempty_sequence(f'2 * {n}')}, {init}, {step}, "
        "s -> named_struct('lvl', s.lvl, 'comp', s.comp))"
    )


def _stage_rings(df: DataFrame) -> DataFrame:
    """Ring bonds: every bond off a breadth-first spanning forest closes a cycle, and a
    tree bond is in a ring exactly when some such fundamental cycle runs through it."""
    G, ADJ = P + "heavy", P + "adj"
    df = df.withColumn(P + "bfs", F.expr(bfs_levels(f"size({G}.atoms)", ADJ)))
    lvl = f"{P}bfs.lvl"
    df = df.withColumn(
        P + "par",
        F.expr(
            f"transform({lvl}, (l, i) -> array_min(transform(filter({ADJ}[i], "
            f"e -> {lvl}[e.nb - 1] = l - 1), e -> e.nb)))"
        ),
    )
    PAR = P + "par"
    walk = (
        f"aggregate(sequence(1, {lvl}[b.a1 - 1] + {lvl}[b.a2 - 1] + 1), "
        "CAST(named_struct('u', b.a1, 'v', b.a2, 'm', array()) AS struct<u:int,v:int,m:array<int>>), "
        f"(w, k) -> CASE WHEN w.u = w.v THEN w "
        f"WHEN {lvl}[w.u - 1] >= {lvl}[w.v - 1] THEN named_struct('u', {PAR}[w.u - 1], 'v', w.v, "
        "'m', concat(w.m, array(w.u))) "
        f"ELSE named_struct('u', w.u, 'v', {PAR}[w.v - 1], 'm', concat(w.m, array(w.v))) END, "
        "w -> w.m)"
    )
    tree = f"(coalesce({PAR}[b.a1 - 1] = b.a2, false) OR coalesce({PAR}[b.a2 - 1] = b.a1, false))"
    ring_nodes = (
        f"array_distinct(flatten(transform(filter({G}.bonds, b -> NOT {tree}), b -> {walk})))"
    )
    ring = bind(
        ring_nodes,
        "rn_",
        f"transform({G}.bonds, b -> NOT {tree} OR "
        f"(coalesce({PAR}[b.a2 - 1] = b.a1, false) AND array_contains(rn_, b.a2)) OR "
        f"(coalesce({PAR}[b.a1 - 1] = b.a2, false) AND array_contains(rn_, b.a1)))",
    )
    return df.withColumn(P + "ring", F.expr(ring))


def _stage_aromatic(df: DataFrame, aromatize: bool) -> DataFrame:
    """Type 4 bonds, plus every bond of a 5 to 7 atom cycle with six pi electrons."""
    G, ADJ, RING = P + "heavy", P + "adj", P + "ring"
    if not aromatize:
        return df.withColumn(P + "aro", F.expr(f"transform({G}.bonds, b -> b.t = 4)"))
    el = f"{G}.atoms[i].el"
    chg = f"{G}.atoms[i].chg"
    pi = (
        f"transform({G}.atoms, (a, i) -> CASE "
        f"WHEN NOT exists({ADJ}[i], e -> {RING}[e.bi]) THEN NULL "
        f"WHEN exists({ADJ}[i], e -> e.t = 2 AND {RING}[e.bi]) THEN 1 "
        f"WHEN ({el} = 'C' AND {chg} < 0) OR ({el} IN ('N', 'O', 'P', 'S') AND {chg} = 0 "
        f"AND forall({ADJ}[i], e -> e.t = 1)) THEN 2 "
        f"WHEN ({el} = 'C' AND {chg} > 0) OR ({el} = 'C' AND exists({ADJ}[i], e -> e.t = 2 "
        f"AND {G}.atoms[e.nb - 1].el IN ('N', 'O', 'S'))) THEN 0 END)"
    )
    df = df.withColumn(P + "pi", F.expr(pi))
    PI = P + "pi"
    # ring neighbours that can take part in an aromatic cycle
    df = df.withColumn(
        P + "enb",
        F.expr(
            f"transform({ADJ}, (es, i) -> IF({PI}[i] IS NULL, cast(array() AS array<struct<nb:int,bi:int>>), "
            f"transform(filter(es, e -> {RING}[e.bi] AND {PI}[e.nb - 1] IS NOT NULL), "
            "e -> named_struct('nb', e.nb, 'bi', e.bi))))"
        ),
    )
    ENB = P + "enb"
    start = (
        f"filter(transform({PI}, (p, i) -> named_struct('p', array(i + 1), 'b', cast(array() AS array<int>), "
        f"'e', coalesce(p, 0))), x -> size({ENB}[x.p[0] - 1]) >= 2)"
    )
    extend = (
        f"flatten(transform(c.paths, q -> transform(filter({ENB}[element_at(q.p, -1) - 1], "
        "e -> e.nb > q.p[0] AND NOT array_contains(q.p, e.nb)), "
        "e -> named_struct('p', concat(q.p, array(e.nb)), 'b', concat(q.b, array(e.bi)), "
        f"'e', q.e + {PI}[e.nb - 1]))))"
    )
    closing = (
        "transform(filter(nx_, q -> size(q.p) >= 5 AND q.e = 6 "
        f"AND exists({ENB}[element_at(q.p, -1) - 1], e -> e.nb = q.p[0])), "
        f"q -> concat(q.b, transform(filter({ENB}[element_at(q.p, -1) - 1], e -> e.nb = q.p[0]), e -> e.bi)))"
    )
    step = bind(extend, "nx_", f"named_struct('paths', nx_, 'bonds', concat(c.bonds, flatten({closing})))")
    cycles = (
        f"aggregate(sequence(1, 6), CAST(named_struct('paths', {start}, 'bonds', array()) AS "
        "struct<paths:array<struct<p:array<int>,b:array<int>,e:int>>,bonds:array<int>>), "
        f"(c, k) -> {step}, c -> array_distinct(c.bonds))"
    )
    aro = bind(
        f"CASE WHEN exists({PI}, p -> p IS NOT NULL) THEN {cycles} ELSE cast(array() AS array<int>) END",
        "ab_",
        f"transform({G}.bonds, (b, j) -> b.t = 4 OR array_contains(ab_, j))",
    )
    return df.withColumn(P + "aro", F.expr(aro))


def _stage_mol(df: DataFrame, out_col: str = "mol") -> DataFrame:
    G, ADJ, RING, ARO, HC = P + "heavy", P + "adj", P + "ring", P + "aro", P + "hc"
    body = (
        f"named_struct("
        f"'atoms', transform({G}.atoms, (a, i) -> named_struct('idx', i + 1, 'element', a.el, "
        f"'charge', a.chg, 'isotope', a.iso, 'h_count', hc_[i], "
        f"'in_ring', exists({ADJ}[i], e -> ring_[e.bi]))), "
        f"'bonds', transform({G}.bonds, (b, j) -> named_struct('a1', b.a1, 'a2', b.a2, "
        f"'bond_type', b.t, 'aromatic', aro_[j], 'in_ring', ring_[j])))"
    )
    # stage columns are bound outside the lambdas so each is evaluated once per row
    mol = f"CASE WHEN {G} IS NOT NULL THEN " + bind(HC, "hc_", bind(ARO, "aro_", bind(RING, "ring_", body))) + " END"
    return df.withColumn(out_col, F.expr(mol).cast(MOL_TYPE))


def with_molecule(
    df: DataFrame,
    col: str = "mol_file",
    aromatize: bool = True,
    reason_col: str | None = "mol_reason",
    out_col: str = "mol",
    expressions_only: bool = False,
) -> DataFrame:
    """Append ``mol`` (and ``reason_col`` unless None) read from the first element of ``col``.

    Rows whose molfile cannot be read keep their place with ``mol`` NULL.  With
    ``aromatize`` off, only bonds written as type 4 are aromatic.  With
    ``expressions_only`` no Python worker is used; the columns are the same.
    """
    if not expressions_only:
        out = df.withColumn(P + "read", molecule_graphs(MOL_TYPE, aromatize)(F.get(F.col(col), 0)))
        out = out.withColumn(out_col, F.col(P + "read.mol"))
        if reason_col:
            out = out.withColumn(reason_col, _missing(col).otherwise(F.col(P + "read.reason")))
        return barrier(out.drop(P + "read"))
    out = _stage_text(df, col)
    out = _stage_block(out)
    out = _stage_reason(out, col)
    out = _stage_heavy(out)
    out = _stage_adjacency(out)
    out = _stage_hydrogens(out)
    out = _stage_rings(out)
    out = _stage_aromatic(out, aromatize)
    out = _stage_mol(out, out_col)
    if reason_col:
        out = out.withColumn(reason_col, F.col(P + "reason"))
    return barrier(out.drop(*[c for c in out.columns if c.startswith(P)]))


def with_reason(df: DataFrame, col: str = "mol_file", reason_col: str = "mol_reason") -> DataFrame:
    """Append only the readability check: ``reason_col`` is NULL for a readable molfile.

    Cheaper than :func:`with_molecule` when only the check is needed.
    """
    return df.withColumn(reason_col, _missing(col).otherwise(molfile_problems()(F.get(F.col(col), 0))))


def atoms(df: DataFrame, *keys: str) -> DataFrame:
    """Long form of ``mol.atoms``: ``keys`` then one row per heavy atom."""
    return df.select(*keys, F.inline("mol.atoms"))


def bonds(df: DataFrame, *keys: str) -> DataFrame:
    """Long form of ``mol.bonds``: ``keys`` then one row per bond."""
    return df.select(*keys, F.inline("mol.bonds"))


def readable(mol: Column | str = "mol") -> Column:
    return F.col(mol).isNotNull() if isinstance(mol, str) else mol.isNotNull()
