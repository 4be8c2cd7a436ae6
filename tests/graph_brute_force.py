"""Plain-Python versions of the graph jobs, for checking the Spark jobs on small inputs."""

from collections import defaultdict, deque

import numpy as np


def neighbours(links):
    cast = defaultdict(set)
    for person, movie in links:
        cast[movie].add(person)
    nbrs = defaultdict(set)
    for people in cast.values():
        for p in people:
            nbrs[p] |= people - {p}
    nodes = {p for p, _ in links}
    return nodes, nbrs


def components(links):
    nodes, nbrs = neighbours(links)
    out = {}
    for start in sorted(nodes):
        if start in out:
            continue
        seen, todo = {start}, [start]
        while todo:
            for q in nbrs[todo.pop()]:
                if q not in seen:
                    seen.add(q)
                    todo.append(q)
        label = min(seen)
        for q in seen:
            out[q] = label
    return out


def distances(links, source):
    nodes, nbrs = neighbours(links)
    if source not in nodes:
        return {}
    dist, queue = {source: 0}, deque([source])
    while queue:
        p = queue.popleft()
        for q in nbrs[p]:
            if q not in dist:
                dist[q] = dist[p] + 1
                queue.append(q)
    return dist


def ranks(links, damping=0.85):
    nodes, nbrs = neighbours(links)
    order = sorted(nodes)
    index = {p: i for i, p in enumerate(order)}
    n = len(order)
    m = np.zeros((n, n))
    for p in order:
        d = len(nbrs[p])
        if d == 0:
            m[:, index[p]] = 1.0 / n
        for q in nbrs[p]:
            m[index[q], index[p]] = 1.0 / d
    a = np.eye(n) - damping * m
    r = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return {p: r[index[p]] for p in order}


def cores(links):
    nodes, nbrs = neighbours(links)
    left, out, k = set(nodes), {}, 0
    while left:
        low = {p for p in left if len(nbrs[p] & left) <= k}
        out |= dict.fromkeys(low, k)
        left -= low
        k += not low
    return out
