"""Naive reference implementations, used as test oracles for algorithms SQL cannot express."""

import math
from collections import Counter, defaultdict

import numpy as np


def vincenty_m(start: list[float], end: list[float]) -> float:
    """Return the Vincenty distance in metres on WGS-84, accurate to 1 mm unless near-antipodal."""
    a, f = 6_378_137.0, 1 / 298.257223563
    b = a * (1 - f)
    u1, u2 = (
        math.atan((1 - f) * math.tan(math.radians(lat))) for lat in (start[1], end[1])
    )
    s1 = math.sin(u1)
    c1 = math.cos(u1)
    s2 = math.sin(u2)
    c2 = math.cos(u2)
    lam = delta_lon = math.radians(end[0] - start[0])
    for _ in range(200):
        sin_arc = math.hypot(c2 * math.sin(lam), c1 * s2 - s1 * c2 * math.cos(lam))
        cos_arc = s1 * s2 + c1 * c2 * math.cos(lam)
        arc = math.atan2(sin_arc, cos_arc)
        sin_azimuth = c1 * c2 * math.sin(lam) / sin_arc
        cos2 = 1 - sin_azimuth**2
        mid = cos_arc - 2 * s1 * s2 / cos2 if cos2 > 1e-15 else 0.0
        c = f / 16 * cos2 * (4 + f * (4 - 3 * cos2))
        correction = arc + c * sin_arc * (mid + c * cos_arc * (2 * mid**2 - 1))
        lam = delta_lon + (1 - c) * f * sin_azimuth * correction
    u = cos2 * (a * a - b * b) / (b * b)
    coef_a = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
    coef_b = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
    inner = cos_arc * (2 * mid**2 - 1) - coef_b / 6 * mid * (4 * sin_arc**2 - 3) * (
        4 * mid**2 - 3
    )
    return b * coef_a * (arc - coef_b * sin_arc * (mid + coef_b / 4 * inner))


def project_to_plane(track: list[list[float]]) -> np.ndarray:
    return np.array(track) * 111_195 * [math.cos(math.radians(track[0][1])), 1]


def distances_to_segment(xy: np.ndarray, first: int, last: int) -> np.ndarray:
    """Return the distance of each intermediate fix to the segment from `first` to `last`."""
    segment = xy[last] - xy[first]
    offsets = xy[first + 1 : last] - xy[first]
    fractions = np.clip(offsets @ segment / (segment @ segment or 1), 0, 1)
    return np.linalg.norm(offsets - np.outer(fractions, segment), axis=1)


def douglas_peucker(
    xy: np.ndarray, first: int, last: int, tolerance: float
) -> set[int]:
    distances = distances_to_segment(xy, first, last)
    if distances.max(initial=0) <= tolerance:
        return {first, last}
    split = first + 1 + int(distances.argmax())
    halves = [
        douglas_peucker(xy, *bounds, tolerance)
        for bounds in ((first, split), (split, last))
    ]
    return set.union(*halves)


def page_rank(edges: Counter) -> dict:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    nodes = sorted({node for edge in edges for node in edge})
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edges.items():
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def find_connected_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def group_by_label(assignments) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    groups = defaultdict(set)
    for member, label in assignments:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def modularity(edges: Counter, labels: dict) -> float:
    total_weight, volume = edges.total(), Counter()
    for (a, b), weight in edges.items():
        volume[labels[a]] += weight
        volume[labels[b]] += weight
    intra_weight = sum(
        weight for (a, b), weight in edges.items() if labels[a] == labels[b]
    )
    return intra_weight / total_weight - sum(
        (v / (2 * total_weight)) ** 2 for v in volume.values()
    )


def louvain(edges: Counter) -> dict:
    """Detect communities with the Louvain method on a dense adjacency matrix."""
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in edges.items():
        weights[nodes.index(a), nodes.index(b)] += weight
    weights += weights.T
    gains = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0)) / weights.sum()
    labels = np.arange(len(nodes))
    while True:
        np.fill_diagonal(gains, 0)
        communities = np.arange(len(gains))
        previous = None
        while previous is None or (communities != previous).any():
            previous = communities.copy()
            for node, row in enumerate(gains):
                community_gains = np.bincount(communities, row, len(gains))
                if community_gains.max() > community_gains[communities[node]] + 1e-9:
                    communities[node] = community_gains.argmax()
        community_ids, communities = np.unique(communities, return_inverse=True)
        if len(community_ids) == len(gains):
            return dict(zip(nodes, labels))
        membership = np.eye(len(community_ids))[communities]
        labels = communities[labels]
        gains = membership.T @ gains @ membership


def k_means_error(xy: np.ndarray, k: int, runs: int) -> float:
    """Return the lowest sum of squared errors over converged runs with k-means++ initialisation."""
    rng, errors = np.random.default_rng(0), []
    for _ in range(runs):
        centroids = xy[rng.integers(len(xy), size=1)]
        while len(centroids) < k:
            sq_dists = ((xy[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, xy[rng.choice(len(xy), p=sq_dists / sq_dists.sum())]]
            )
        previous = None
        while previous is None or not np.allclose(previous, centroids):
            sq_dists = ((xy[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_dists.argmin(axis=1)
            previous = centroids.copy()
            for cluster in np.unique(labels):
                centroids[cluster] = xy[labels == cluster].mean(axis=0)
        errors.append(sq_dists.min(axis=1).sum())
    return min(errors)
