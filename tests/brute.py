"""Brute-force NumPy versions of the clustering rules, written from their
definitions, to check the distributed operators on small inputs."""

from __future__ import annotations

import numpy as np


def dbscan(ids: list[str], x: np.ndarray, eps: float, min_samples: int):
    """Labels and core flags by the definition: neighbours within eps
    (itself included), clusters numbered by smallest core id, border points
    to the lowest-numbered reachable cluster."""
    n = len(ids)
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    nb = d2 <= eps * eps
    core = nb.sum(1) >= min_samples
    comp = -np.ones(n, dtype=int)
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = i
            while stack:
                p = stack.pop()
                for q in np.flatnonzero(nb[p] & core):
                    if comp[q] < 0:
                        comp[q] = i
                        stack.append(q)
    roots = sorted({c for c in comp if c >= 0}, key=lambda c: min(ids[j] for j in np.flatnonzero(comp == c)))
    number = {c: k for k, c in enumerate(roots)}
    labels = np.full(n, -1)
    for i in range(n):
        if core[i]:
            labels[i] = number[comp[i]]
        else:
            reach = [number[comp[j]] for j in np.flatnonzero(nb[i] & core)]
            labels[i] = min(reach) if reach else -1
    return labels, core


def silhouette(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    uniq = np.unique(labels)
    out = np.zeros(len(x))
    if len(uniq) < 2:
        return np.full(len(x), np.nan)
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == u].mean() for u in uniq if u != labels[i])
        m = max(a, b)
        out[i] = 0.0 if m == 0 else (b - a) / m
    return out
