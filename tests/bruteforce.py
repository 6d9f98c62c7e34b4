"""Plain-Python reference walks over small molecule graphs, for tests only."""

from collections import Counter, deque


def symbol(bond):
    t, aromatic = bond
    return ":" if aromatic else {1: "-", 2: "=", 3: "#"}.get(t, ":")


def graph(mol):
    adj = {a.idx: [] for a in mol.atoms}
    for b in mol.bonds:
        s = symbol((b.bond_type, b.aromatic))
        adj[b.a1].append((b.a2, s))
        adj[b.a2].append((b.a1, s))
    labels = {a.idx: a.element for a in mol.atoms}
    return adj, labels


def dfs_counts(mol, depth=8):
    """Every simple path of 0..depth bonds once, keyed by its smaller reading."""
    adj, lab = graph(mol)
    out = Counter()

    def walk(path, tokens):
        if len(path) > 1 and path[0] < path[-1]:
            fwd = "".join(tokens)
            rev_tokens = tokens[::-1]
            rev = "".join(rev_tokens)
            out[min(fwd.encode(), rev.encode()).decode()] += 1
        if len(path) - 1 == depth:
            return
        for nb, s in adj[path[-1]]:
            if nb not in path:
                walk(path + [nb], tokens + [s, lab[nb]])

    for a in adj:
        out[lab[a]] += 1
        walk([a], [lab[a]])
    return dict(out)


def distances(mol):
    adj, _ = graph(mol)
    dist = {}
    for s in adj:
        d = {s: 0}
        q = deque([s])
        while q:
            x = q.popleft()
            for y, _ in adj[x]:
                if y not in d:
                    d[y] = d[x] + 1
                    q.append(y)
        dist[s] = d
    return dist
