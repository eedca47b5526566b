"""Brute-force graph answers in plain Python, for checking the Spark jobs on small graphs."""

import collections
import re

import duckdb


def parse_edges(lines):
    edges = []
    for line in lines:
        t = line.strip().split()
        if not t or not all(re.fullmatch(r"[0-9]+", x) for x in t):
            continue
        edges += [(int(t[0]), int(x)) for x in t[1:]]
    return edges


def table_edges(tables_dir):
    lines = [r[0] for r in duckdb.sql(f"SELECT line FROM '{tables_dir}/appearances.parquet'").fetchall()]
    return parse_edges(lines)


def vertices(edges):
    v = set()
    for a, b in edges:
        v.add(a)
        v.add(b)
    return v


def bfs(edges, source, max_hops):
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    dist = {source: 0}
    q = collections.deque([source])
    while q:
        x = q.popleft()
        if dist[x] == max_hops:
            continue
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    return dist


def weak_components(edges):
    parent = {v: v for v in vertices(edges)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def strong_components(edges):
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    index, low, stack, on, comp = {}, {}, [], set(), {}
    counter = 0
    for root in sorted(vertices(edges)):
        if root in index:
            continue
        work = [(root, iter(sorted(adj[root])))]
        index[root] = low[root] = counter
        counter += 1
        stack.append(root)
        on.add(root)
        while work:
            v, it = work[-1]
            advanced = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter
                    counter += 1
                    stack.append(w)
                    on.add(w)
                    work.append((w, iter(sorted(adj[w]))))
                    advanced = True
                    break
                if w in on:
                    low[v] = min(low[v], index[w])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[v])
            if low[v] == index[v]:
                members = []
                while True:
                    w = stack.pop()
                    on.discard(w)
                    members.append(w)
                    if w == v:
                        break
                for w in members:
                    comp[w] = min(members)
    return comp


def triangles(edges):
    und = collections.defaultdict(set)
    for a, b in edges:
        if a != b:
            und[a].add(b)
            und[b].add(a)
    count = {v: 0 for v in vertices(edges)}
    for a in und:
        for b in und[a]:
            if b <= a:
                continue
            for c in und[a] & und[b]:
                if c > b:
                    count[a] += 1
                    count[b] += 1
                    count[c] += 1
    return count


def pagerank(edges, reset=0.15, iterations=300):
    out = collections.Counter(a for a, _ in edges)
    w = collections.Counter(edges)
    verts = vertices(edges)
    r = {v: reset for v in verts}
    for _ in range(iterations):
        s = collections.defaultdict(float)
        for (a, b), n in w.items():
            s[b] += r[a] * n / out[a]
        r = {v: reset + (1 - reset) * s[v] for v in verts}
    return r
