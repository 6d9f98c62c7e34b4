"""Render small V2000 molfiles for tests.  All molecules here are made up for the tests."""

from __future__ import annotations


def molfile(atoms, bonds, title="test", charges=None, isotopes=None, chg_lines=None, crlf=False,
            blank_title=False, end=True):
    """``atoms``: element symbols, or (symbol, charge code) pairs; ``bonds``: (a1, a2, type)."""
    lines = ["" if blank_title else title, "  fixture", ""]
    lines.append(f"{len(atoms):3d}{len(bonds):3d}  0  0  0  0  0  0  0  0999 V2000")
    for a in atoms:
        el, code = (a, 0) if isinstance(a, str) else a
        lines.append(f"    0.0000    0.0000    0.0000 {el:<3} 0{code:3d}  0  0  0  0  0  0  0  0  0  0")
    for a1, a2, t in bonds:
        lines.append(f"{a1:3d}{a2:3d}{t:3d}  0  0  0  0")
    if chg_lines:
        for entries in chg_lines:
            lines.append(f"M  CHG{len(entries):3d}" + "".join(f" {a:3d} {v:3d}" for a, v in entries))
    if isotopes:
        lines.append(f"M  ISO{len(isotopes):3d}" + "".join(f" {a:3d} {v:3d}" for a, v in isotopes))
    if end:
        lines.append("M  END")
    sep = "\r\n" if crlf else "\n"
    return sep.join(lines) + sep


def chain(el, n, t=1):
    return [el] * n, [(i, i + 1, t) for i in range(1, n)]


GOLDEN = {
    "methane": (["C"], []),
    "ethanol": (["C", "C", "O"], [(1, 2, 1), (2, 3, 1)]),
    "acetic_acid": (["C", "C", "O", "O"], [(1, 2, 1), (2, 3, 2), (2, 4, 1)]),
    "cyclopropane": (["C", "C", "C"], [(1, 2, 1), (2, 3, 1), (1, 3, 1)]),
    "benzene": (["C"] * 6, [(1, 2, 4), (2, 3, 4), (3, 4, 4), (4, 5, 4), (5, 6, 4), (1, 6, 4)]),
    "benzene_kekule": (["C"] * 6, [(1, 2, 1), (2, 3, 2), (3, 4, 1), (4, 5, 2), (5, 6, 1), (1, 6, 2)]),
    "butyramide": (["C", "C", "C", "C", "O", "N"], [(1, 2, 1), (2, 3, 1), (3, 4, 1), (4, 5, 2), (4, 6, 1)]),
    "glycine_zwitterion": ([("N", 3), "C", "C", "O", ("O", 5)], [(1, 2, 1), (2, 3, 1), (3, 4, 2), (3, 5, 1)]),
    "sodium_chloride": ([("Na", 3), ("Cl", 5)], []),
    "decane": chain("C", 10),
}
