"""One outline around overlapping or adjoining polygons.

All edges are cut where they meet, on a fine grid of coordinates. Of the pieces,
those stay that have covered ground on exactly one side; they are joined to
rings with the covered ground on their left.
"""

from __future__ import annotations

import struct
from collections import defaultdict

import numpy as np
import pandas as pd

from microsurvey.functions.wkb import WKB_MULTIPOLYGON, WKB_POLYGON

# Coordinates are rounded to this many parts of a degree, far below the accuracy of any boundary.
GRID = 10_000_000_000
# Edges this close (in parts) to a point meet it.
NEAR = 2.0
# Width of the cells in which edges are compared, in parts.
CELL = GRID // 20
# Pairs of pieces compared at a time.
BLOCK = 4_000_000


def near_pairs(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of edges (rows x1, y1, x2, y2) that share a cell of the grid."""
    low, high = np.minimum(edges[:, :2], edges[:, 2:]) // CELL, np.maximum(edges[:, :2], edges[:, 2:]) // CELL
    spans = (high - low + 1).astype(int)
    cells = spans.prod(1)
    edge = np.repeat(np.arange(len(edges)), cells)
    number = np.arange(len(edge)) - np.repeat(np.cumsum(cells) - cells, cells)
    table = pd.DataFrame({"x": low[edge, 0] + number % spans[edge, 0], "y": low[edge, 1] + number // spans[edge, 0], "edge": edge})
    pairs = table.merge(table, on=["x", "y"])
    pairs = pairs.loc[pairs["edge_x"] < pairs["edge_y"], ["edge_x", "edge_y"]].drop_duplicates().to_numpy()
    return pairs[:, 0], pairs[:, 1]


def pieces_of(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The edges cut wherever they meet, from left to right (or upwards), and the edge each piece comes from."""
    a, b = near_pairs(edges)
    start, along = edges[:, :2], edges[:, 2:] - edges[:, :2]
    cuts = [(np.arange(len(edges)), edges[:, :2]), (np.arange(len(edges)), edges[:, 2:])]
    at_end = np.zeros(len(a), bool)
    for one, other in ((a, b), (b, a)):
        length = np.hypot(*along[one].T)
        for point in (edges[other, :2], edges[other, 2:]):
            away = point - start[one]
            aside = np.abs(along[one, 0] * away[:, 1] - along[one, 1] * away[:, 0]) / length
            place = (along[one] * away).sum(1) / length
            on = (aside <= NEAR) & (place >= -NEAR) & (place <= length + NEAR)
            cuts.append((one[on], point[on]))
            at_end |= on
    turn = along[a, 0] * along[b, 1] - along[a, 1] * along[b, 0]
    away = start[b] - start[a]
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (away[:, 0] * along[b, 1] - away[:, 1] * along[b, 0]) / turn
        u = (away[:, 0] * along[a, 1] - away[:, 1] * along[a, 0]) / turn
    cross = ~at_end & (t > 0) & (t < 1) & (u > 0) & (u < 1)
    points = np.rint(start[a[cross]] + t[cross, None] * along[a[cross]])
    cuts += [(a[cross], points), (b[cross], points)]
    edge, point = np.concatenate([e for e, _ in cuts]), np.concatenate([p for _, p in cuts])
    order = np.lexsort(((along[edge] * (point - start[edge])).sum(1), edge))
    edge, point = edge[order], point[order]
    same = (edge[1:] == edge[:-1]) & (point[1:] != point[:-1]).any(1)
    pieces = np.hstack([point[:-1], point[1:]])[same]
    backwards = (pieces[:, 0] > pieces[:, 2]) | ((pieces[:, 0] == pieces[:, 2]) & (pieces[:, 1] > pieces[:, 3]))
    pieces[backwards] = pieces[backwards][:, [2, 3, 0, 1]]
    return pieces, edge[:-1][same]


def border(pieces: np.ndarray, polygon: np.ndarray) -> np.ndarray:
    """The pieces with ground covered by any polygon on one side only, turned to have it on their left."""
    order = np.argsort(polygon, kind="stable")
    pieces, polygon = pieces[order], polygon[order]
    starts = np.flatnonzero(np.diff(polygon, prepend=-1))
    different, number = np.unique(pieces, axis=0, return_inverse=True)
    number = number.ravel()
    kept = []
    upright = different[:, 0] == different[:, 2]
    for vertical in (False, True):
        # Look upwards from the middle of a piece; for upright ones everything is turned, so that this is to the right.
        turned = [1, 0, 3, 2] if vertical else [0, 1, 2, 3]
        lines, chosen = pieces[:, turned], np.flatnonzero(upright == vertical)
        x1, y1, x2, y2 = lines.T
        step = max(1, BLOCK // len(lines))
        for at in range(0, len(chosen), step):
            which = chosen[at : at + step]
            own = different[which][:, turned]
            x, y = ((own[:, k] + own[:, k + 2])[:, None] / 2 for k in (0, 1))
            spans = (np.minimum(x1, x2) <= x) & (x < np.maximum(x1, x2))
            with np.errstate(divide="ignore", invalid="ignore"):
                beyond = spans & (y1 + (x - x1) * ((y2 - y1) / (x2 - x1)) > y)
            self = number == which[:, None]
            far = np.add.reduceat(beyond & ~self, starts, axis=1, dtype=np.int64)
            near = far + np.add.reduceat(self, starts, axis=1, dtype=np.int64)
            far, near = (far % 2).any(1), (near % 2).any(1)
            forward, back = (near, far) if vertical else (far, near)
            kept += [different[which[forward & ~back]], different[which[back & ~forward]][:, [2, 3, 0, 1]]]
    return np.concatenate(kept)


def rings_of(lines: np.ndarray) -> list[np.ndarray]:
    """Closed rings from directed lines; a ring that comes to one of its points again is split there."""
    onward = defaultdict(list)
    for x1, y1, x2, y2 in lines.tolist():
        onward[x1, y1].append((x2, y2))
    found = []
    for first in list(onward):
        while onward[first]:
            path, place = [first], {first: 0}
            while onward[path[-1]]:
                here = path[-1]
                if len(onward[here]) > 1 and len(path) > 1:
                    back = np.arctan2(path[-2][1] - here[1], path[-2][0] - here[0])
                    # The next line clockwise from where we came bounds the same ground.
                    onward[here].sort(key=lambda p: -((back - np.arctan2(p[1] - here[1], p[0] - here[0])) % (2 * np.pi)))
                point = onward[here].pop()
                if point in place:
                    begin = place[point]
                    found.append(np.array([*path[begin:], point]))
                    for p in path[begin + 1 :]:
                        del place[p]
                    del path[begin + 1 :]
                else:
                    place[point] = len(path)
                    path.append(point)
    return found


def signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2)


def holds(ring: np.ndarray, point: np.ndarray) -> bool:
    a, b = ring[:-1], ring[1:]
    between = (a[:, 1] > point[1]) != (b[:, 1] > point[1])
    a, b = a[between], b[between]
    return bool((a[:, 0] + (point[1] - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1]) > point[0]).sum() % 2)


def merged(polygons: list[list[np.ndarray]]) -> tuple[bytes | None, float]:
    """Well-known binary of the ground that at least one polygon covers, and its area."""
    edges, polygon = [], []
    for number, rings in enumerate(polygons):
        for ring in rings:
            points = np.rint(ring * GRID)
            lines = np.hstack([points[:-1], points[1:]])
            edges.append(lines[(lines[:, :2] != lines[:, 2:]).any(1)])
            polygon.append(np.full(len(edges[-1]), number))
    edges, polygon = np.concatenate(edges), np.concatenate(polygon)
    if not len(edges):
        return None, 0.0
    pieces, source = pieces_of(edges)
    rings = [ring / GRID for ring in rings_of(border(pieces, polygon[source]))]
    sized = sorted(((signed_area(r), r) for r in rings), key=lambda pair: pair[0])
    outer = [(area, [ring]) for area, ring in sized if area > 0]  # smallest first
    for area, ring in sized:
        if area < 0:
            inside = (ring[0] + ring[1]) / 2
            next((group for size, group in outer if size > -area and holds(group[0], inside)), []).append(ring)
    parts = [struct.pack("<BII", 1, WKB_POLYGON, len(g)) + b"".join(struct.pack("<I", len(r)) + r.astype("<f8").tobytes() for r in g) for _, g in outer]
    if not parts:
        return None, 0.0
    value = parts[0] if len(parts) == 1 else struct.pack("<BII", 1, WKB_MULTIPOLYGON, len(parts)) + b"".join(parts)
    return value, sum(area for area, _ in sized)
