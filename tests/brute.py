"""Plain-Python statements of the definitions, used to check the Spark jobs."""

from collections import defaultdict
from decimal import Decimal

HALF = Decimal("0.5")


def consolidated(stakes):
    g = defaultdict(Decimal)
    for o, d, w in stakes:
        if o != d:
            g[(o, d)] += Decimal(str(w))
    return g


def control_set(stakes, s):
    """Smallest set containing s and every company its members hold above one half."""
    g = consolidated(stakes)
    members = {s}
    while True:
        held = defaultdict(Decimal)
        for (o, d), w in g.items():
            if o in members and d not in members:
                held[d] += w
        new = {d for d, w in held.items() if w > HALF}
        if not new:
            return members
        members |= new


def controls(stakes, s, t):
    return s == t or t in control_set(stakes, s)


def rounds(stakes, s):
    g = consolidated(stakes)
    members, out, r = {s}, {}, 0
    while True:
        r += 1
        held = defaultdict(Decimal)
        for (o, d), w in g.items():
            if o in members and d not in members:
                held[d] += w
        new = {d for d, w in held.items() if w > HALF}
        if not new:
            return out
        for d in new:
            out[d] = r
        members |= new


def components(links):
    """Groups of at least two companies that reach each other along links."""
    nodes = {x for e in links for x in e}
    nxt = defaultdict(set)
    for a, b in links:
        if a != b:
            nxt[a].add(b)

    def reach(a):
        seen, todo = set(), [a]
        while todo:
            x = todo.pop()
            for y in nxt[x]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        return seen

    r = {x: reach(x) for x in nodes}
    out = {}
    for x in nodes:
        grp = {y for y in r[x] if x in r[y]} | {x}
        if len(grp) >= 2 and x in r[x]:
            out[x] = min(grp)
    return out



def _roles(g, prot, s):
    """Role and parent of every company of a consolidated graph, first match wins."""
    held, top, owns, by_source, companies = defaultdict(Decimal), {}, set(), {}, set()
    for (o, d), w in g.items():
        companies |= {o, d}
        owns.add(o)
        held[d] += w
        if d not in top or (w, -o) > (top[d][0], -top[d][1]):
            top[d] = (w, o)
        if o == s:
            by_source[d] = w
    out = {}
    for c in companies:
        if c in prot:
            out[c] = ("protected", None)
        elif c not in owns or held[c] <= HALF:
            out[c] = ("removable", None)
        elif (c in top and top[c][0] > HALF and held[c] - top[c][0] <= HALF) or by_source.get(c, 0) > HALF:
            out[c] = ("absorbable", s if by_source.get(c, 0) > HALF else top[c][1])
        else:
            out[c] = ("kept", None)
    return out


def reduce(g, s, t, prune_first, boundary=()):
    """The reduced graph by the stated pruning and contraction rules."""
    prot = {s, t} | set(boundary)
    if prune_first:
        while True:
            r = _roles(g, prot, s)
            gone = {c for c, (role, _) in r.items() if role == "removable"}
            if not gone:
                break
            g = {k: w for k, w in g.items() if k[0] not in gone and k[1] not in gone}
    while True:
        r = _roles(g, prot, s)
        if not any(role in ("removable", "absorbable") for role, _ in r.values()):
            return g
        controller = {}
        for c, (role, parent) in r.items():
            if role != "absorbable":
                continue
            seen, u = {c}, parent
            while r[u][0] == "absorbable" and u not in seen:
                seen.add(u)
                u = r[u][1]
            if r[u][0] in ("kept", "protected"):
                controller[c] = u
        new = defaultdict(Decimal)
        for (o, d), w in g.items():
            if r[d][0] not in ("kept", "protected"):
                continue
            u = o if r[o][0] in ("kept", "protected") else controller.get(o)
            if u is None or u == d:
                continue
            new[(u, d)] += w
        g = dict(new)
