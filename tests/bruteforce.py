"""Small brute-force versions of the clustering rules, for tests."""

from __future__ import annotations

import numpy as np


def haversine_matrix(lat, lon, radius=6371.0):
    p, lam = np.radians(lat), np.radians(lon)
    a = (np.sin((p[None, :] - p[:, None]) / 2) ** 2
         + np.cos(p[:, None]) * np.cos(p[None, :]) * np.sin((lam[None, :] - lam[:, None]) / 2) ** 2)
    return 2 * radius * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def dbscan(ids, lat, lon, rank, eps=5.0, min_pts=3):
    """Labels by the rules: components of cores numbered by first core in rank order."""
    near = haversine_matrix(np.asarray(lat, float), np.asarray(lon, float)) <= eps
    core = near.sum(1) >= min_pts
    comp = -np.ones(len(ids), int)
    c = 0
    for i in np.argsort(rank):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], c
            while stack:
                j = stack.pop()
                for k in np.nonzero(near[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    labels = comp.copy()
    for i in range(len(ids)):
        if not core[i]:
            cs = comp[near[i] & core]
            labels[i] = cs.min() if len(cs) else -1
    return dict(zip(ids, labels.tolist()))


def time_dbscan(items, eps, min_pts):
    """items: (t, id) of one group. Returns {id: cluster number in time order, or -1}."""
    items = sorted(items)
    ts = [t for t, _ in items]
    core = [sum(1 for u in ts if abs(u - t) <= eps) >= min_pts for t in ts]
    lab = [-1] * len(items)
    c, last = -1, None
    for i, t in enumerate(ts):
        if core[i]:
            if last is None or t - last > eps:
                c += 1
            lab[i], last = c, t
    for i, t in enumerate(ts):
        if core[i]:
            continue
        prev = [j for j in range(len(ts)) if core[j] and ts[j] <= t]
        nxt = [j for j in range(len(ts)) if core[j] and ts[j] > t]
        if prev and t - ts[prev[-1]] <= eps:
            lab[i] = lab[prev[-1]]
        elif nxt and ts[nxt[0]] - t <= eps:
            lab[i] = lab[nxt[0]]
    return {items[i][1]: lab[i] for i in range(len(items))}


def distance_km(a, b):
    """Great-circle distance of two (lat, lon) positions."""
    return haversine_matrix(np.array([a[0], b[0]]), np.array([a[1], b[1]]))[0, 1]


def summarised_hotspots(rows):
    """(count, mean severity, lat, lon) of every space-time cluster; rows are (time in µs, id, lat, lon, severity)."""
    rows = sorted(rows)
    spatial = dbscan([r[1] for r in rows], [r[2] for r in rows], [r[3] for r in rows], range(len(rows)))
    out = []
    for cluster in sorted(set(spatial.values()) - {-1}):
        members = [r for r in rows if spatial[r[1]] == cluster]
        times = time_dbscan([r[:2] for r in members], 7_200_000_000, 3)
        for number in sorted(set(times.values()) - {-1}):
            spot = [r for r in members if times[r[1]] == number]
            known = [r[4] for r in spot if r[4] is not None]
            out.append((len(spot), round(np.mean(known), 2) if known else 0,
                        round(np.mean([r[2] for r in spot]), 4), round(np.mean([r[3] for r in spot]), 4)))
    return out
