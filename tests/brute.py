"""Brute-force reference implementations of the geometry operations, used to verify job results."""

from __future__ import annotations

import ast
import math
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq

from landlattice.kernels import hexagons
from landlattice.sources.datasets import DATASETS

NUMBER_PATTERN = re.compile(r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?")
_NESTING_DEPTHS = {
    "POINT": 1,
    "LINESTRING": 1,
    "POLYGON": 2,
    "MULTIPOINT": 2,
    "MULTILINESTRING": 2,
    "MULTIPOLYGON": 3,
}


def parse_wkt(wkt: str | None, allowed_kinds=tuple(_NESTING_DEPTHS)):
    """Parse a WKT string into its validation status, geometry type and parts."""
    if wkt is None:
        return "missing", None, None
    kind, body = re.fullmatch(r"\s*([A-Za-z]*)\s*(.*?)\s*", wkt.upper(), re.S).groups()
    if kind in _NESTING_DEPTHS and body == "EMPTY":
        return "empty", None, None
    literal = re.sub(
        rf"({NUMBER_PATTERN.pattern})\s+({NUMBER_PATTERN.pattern})",
        lambda pair: f"[{float(pair[1])},{float(pair[2])}]",
        body,
    )
    try:
        coords = ast.literal_eval(literal.replace("(", "[").replace(")", "]"))
        parts = {
            1: [[coords]],
            2: [coords] if kind == "POLYGON" else [[line] for line in coords],
            3: coords,
        }[_NESTING_DEPTHS[kind]]
        parts = [
            [np.array([(x, y) for x, y in ring], float) for ring in part]
            for part in parts
        ]
    except (ValueError, SyntaxError, KeyError, TypeError):
        return "malformed", None, None
    rings = [ring for part in parts for ring in part]
    if kind not in allowed_kinds:
        return "wrong_kind", None, None
    if "LINE" in kind and min(map(len, rings)) < 2:
        return "degenerate", None, None
    if "POLYGON" in kind and any(
        len(ring) < 4 or (ring[0] != ring[-1]).any() for ring in rings
    ):
        return "degenerate", None, None
    return "ok", kind, parts


def to_lon_lat(xy: np.ndarray) -> np.ndarray:
    e = 0.08181919104281579
    n = -0.60184610505263
    scale = -12849334.583618212
    origin = -8472630.518464573
    east = xy[:, 0] - 2_500_000
    north = origin - (xy[:, 1] - 2_500_000)
    t = (-np.hypot(east, north) / scale) ** (1 / n)
    lat = 0
    for _ in range(9):
        lat = np.pi / 2 - 2 * np.arctan(
            t * ((1 - e * np.sin(lat)) / (1 + e * np.sin(lat))) ** (e / 2)
        )
    return np.column_stack(
        [145 + np.degrees(np.arctan2(-east, -north) / n), np.degrees(lat)]
    )


def from_mercator(xy: np.ndarray) -> np.ndarray:
    return np.degrees(
        [xy[:, 0] / 6378137, 2 * np.arctan(np.exp(xy[:, 1] / 6378137)) - np.pi / 2]
    ).T


def to_mercator(lon_lat: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(lon_lat).T
    return 6378137 * np.column_stack([lon, np.log(np.tan(np.pi / 4 + lat / 2))])


def from_national_grid(xy: np.ndarray) -> np.ndarray:
    """Convert EPSG:3577 coordinates to lon/lat by iteratively inverting the Albers conic projection."""
    e = 0.08181919104281579

    def q(lat):
        return (1 - e * e) * (
            np.sin(lat) / (1 - (e * np.sin(lat)) ** 2) + np.arctanh(e * np.sin(lat)) / e
        )

    parallels = np.radians([-18, -36])
    m = np.cos(parallels) ** 2 / (1 - (e * np.sin(parallels)) ** 2)
    n = (m[0] - m[1]) / (q(parallels[1]) - q(parallels[0]))
    c = m[0] + n * q(parallels[0])
    east, north, lat = xy[:, 0] / 6378137, np.sqrt(c) / n - xy[:, 1] / 6378137, 0
    for _ in range(20):
        lat += ((c - (east**2 + north**2) * n * n) / n - q(lat)) / (2 * np.cos(lat))
    return np.column_stack(
        [132 + np.degrees(np.arctan2(-east, -north) / n), np.degrees(lat)]
    )


def to_utm(lon_lat: np.ndarray, srid: int) -> np.ndarray:
    """Project to UTM by its definition: northing + i * easting is the meridian arc at a complex isometric latitude."""
    e, (lon, lat) = (
        0.08181919084262149,
        np.radians(lon_lat - (6 * (srid % 100) - 183, 0)).T,
    )
    isometric = (
        np.arcsinh(np.tan(lat))
        - e * np.arctanh(e * np.sin(lat))
        + 1j * np.angle(np.exp(1j * lon))
    )
    for _ in range(12):
        lat = np.arctan(np.sinh(isometric + e * np.arctanh(e * np.sin(lat))))
    nodes, weights = np.polynomial.legendre.leggauss(20)
    arc = (
        0.9996
        * 6378137
        * (1 - e * e)
        * lat
        / 2
        * ((1 - (e * np.sin(np.outer(lat, nodes + 1) / 2)) ** 2) ** -1.5 @ weights)
    )
    return np.column_stack([arc.imag + 500_000, arc.real + 10_000_000 * (srid > 32700)])


def from_utm(xy: np.ndarray, srid: int) -> np.ndarray:
    lon_lat = np.column_stack(
        [
            np.full(len(xy), 6 * (srid % 100) - 183),
            (xy[:, 1] - 10_000_000 * (srid > 32700)) / 111_000,
        ]
    )
    for _ in range(20):
        metres_per_degree = 111_000 * np.column_stack(
            [np.cos(np.radians(lon_lat[:, 1])), np.ones(len(xy))]
        )
        lon_lat += (xy - to_utm(lon_lat, srid)) / metres_per_degree
    return lon_lat


def load_place_boxes(data_dir: str) -> list[dict]:
    """Load the gazetteer entries with a valid bounding box, adding it as ``box`` (west, south, east, north)."""
    places = []
    for entry in table(data_dir, "gazetteer"):
        if len(raw_bounds := entry["boundingbox"] or ()) == 4 and all(
            NUMBER_PATTERN.fullmatch((value or "").strip()) for value in raw_bounds
        ):
            south, north, west, east = map(float, raw_bounds)
            if (
                south <= north
                and west <= east
                and math.isfinite(south + north + west + east)
            ):
                places.append(entry | {"box": (west, south, east, north)})
    return places


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def usable(
    data_dir: str, name: str, lon_lat: bool = False, distinct: bool = False
) -> list[dict]:
    """Return a layer's rows with valid geometry, adding ``kind``, ``parts``, ``rings`` and the first vertex ``at``."""
    dataset, rows = DATASETS[name], []
    source = table(data_dir, name)
    for row in (
        {row[dataset.key]: row for row in source}.values() if distinct else source
    ):
        status, kind, parts = parse_wkt(row["geometry"], dataset.kinds)
        if status == "ok":
            parts = [
                [to_lon_lat(ring) if lon_lat else ring for ring in part]
                for part in parts
            ]
            rows.append(
                row
                | {
                    "kind": kind,
                    "parts": parts,
                    "rings": sum(parts, []),
                    "at": parts[0][0][0],
                }
            )
    return rows


def get_coordinates(rows: list[dict]) -> np.ndarray:
    return np.array([row["at"] for row in rows]).reshape(-1, 2)


def bounds(rings) -> tuple[float, ...]:
    xy = np.concatenate(rings)
    return *xy.min(axis=0).tolist(), *xy.max(axis=0).tolist()


def boxes_intersect(a, b) -> bool:
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def find_points_in_bounds(points: np.ndarray, rings, margin: float = 0.0) -> np.ndarray:
    box = np.array(bounds(rings))
    return np.flatnonzero(
        ((points >= box[:2] - margin) & (points <= box[2:] + margin)).all(axis=1)
    )


def find_points_in_polygon(points: np.ndarray, rings) -> np.ndarray:
    """Return the indices of the points strictly inside the polygon."""
    candidates, (starts, ends), inside = (
        find_points_in_bounds(points, rings),
        get_edge_endpoints(rings),
        [],
    )
    for chunk in np.array_split(
        candidates, 1 + len(candidates) * len(starts) // 200_000
    ):
        x, y = points[chunk].T
        point_idx, edge_idx = np.nonzero(
            (starts.imag - y[:, None]) * (ends.imag - y[:, None]) <= 0
        )
        a = starts[edge_idx]
        b = ends[edge_idx]
        x = x[point_idx]
        y = y[point_idx]
        side = (b - a).real * (y - a.imag) - (b - a).imag * (x - a.real)
        crossings = np.bincount(
            point_idx[((a.imag > y) != (b.imag > y)) & ((side > 0) == (b.imag > y))],
            minlength=len(chunk),
        )
        boundary_hits = np.bincount(
            point_idx[(side == 0) & ((x - a.real) * (x - b.real) <= 0)],
            minlength=len(chunk),
        )
        inside.append(chunk[(crossings % 2 == 1) & (boundary_hits == 0)])
    return np.concatenate(inside)


def get_edge_endpoints(rings) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end points of all edges as complex numbers."""
    return tuple(
        np.concatenate([ring[vertex_slice] for ring in rings]) @ [1, 1j]
        for vertex_slice in (slice(-1), slice(1, None))
    )


def compute_distances(points: np.ndarray, rings) -> np.ndarray:
    z = points @ [1, 1j]
    min_distances = np.full(len(points), np.inf)
    for a, b in zip(*get_edge_endpoints(rings)):
        fraction = np.clip(((z - a) / (b - a)).real, 0, 1) if a != b else 0
        min_distances = np.minimum(min_distances, np.abs(z - a - fraction * (b - a)))
    return min_distances


def length(lines) -> float:
    a, b = get_edge_endpoints(lines)
    return float(np.abs(b - a).sum())


def compute_moments(parts) -> np.ndarray:
    """Return the polygons' total area and first moments (area times centroid x and y)."""
    total = np.zeros(3)
    for part in parts:
        for ring_idx, ring in enumerate(part):
            if len(ring):
                a, b = ring[:-1] - ring[0], ring[1:] - ring[0]
                cross = a[:, 0] * b[:, 1] - a[:, 1] * b[:, 0]
                sign = np.sign(cross.sum()) * (-1 if ring_idx else 1)
                total += sign * np.array(
                    [
                        cross.sum() / 2,
                        *(cross @ (a + b) / 6 + ring[0] * cross.sum() / 2),
                    ]
                )
    return total


def compute_area(parts) -> float:
    return float(compute_moments(parts)[0])


def clip_to_convex(ring: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Clip a ring to a convex, counter-clockwise window using the Sutherland-Hodgman algorithm."""
    points = (ring @ [1, 1j]).tolist()
    for a, b in pairwise((window @ [1, 1j]).tolist()):
        signed_distances = [((point - a) / (b - a)).imag for point in points]
        clipped = []
        for (p, q), (dist_p, dist_q) in zip(
            pairwise(points), pairwise(signed_distances)
        ):
            clipped += [p] * (dist_p >= 0) + (
                [p + (q - p) * dist_p / (dist_p - dist_q)]
                if dist_p * dist_q < 0
                else []
            )
        points = clipped + clipped[:1]
    return np.array([(point.real, point.imag) for point in points]).reshape(-1, 2)


def find_edge_intersections(
    a: complex, b: complex, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the fractions, between 0 and 1, along the edge from ``a`` to ``b`` where it crosses the other edges."""
    p = (starts - a) / (b - a)
    q = (ends - a) / (b - a)
    crosses = (p.imag > 0) != (q.imag > 0)
    fractions = (
        p[crosses] + (q - p)[crosses] * p[crosses].imag / (p - q)[crosses].imag
    ).real
    return fractions[(fractions > 0) & (fractions < 1)]


def split_lines_by_polygons(
    lines, polygons
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split lines at polygon boundaries and return segment lengths, midpoints and a containment mask per polygon."""
    starts, ends = get_edge_endpoints([ring for rings in polygons for ring in rings])
    lengths, midpoints = [np.empty(0)], [np.empty(0)]
    for a, b in zip(*get_edge_endpoints(lines)):
        if a != b:
            splits = np.sort(
                np.append(find_edge_intersections(a, b, starts, ends), [0, 1])
            )
            lengths.append(np.diff(splits) * abs(b - a))
            midpoints.append(a + (b - a) * (splits[1:] + splits[:-1]) / 2)
    midpoints_xy = np.column_stack(
        [np.concatenate(midpoints).real, np.concatenate(midpoints).imag]
    )
    inside = np.zeros((len(polygons), len(midpoints_xy)), bool)
    for mask, rings in zip(inside, polygons):
        mask[find_points_in_polygon(midpoints_xy, rings)] = True
    return np.concatenate(lengths), midpoints_xy, inside


def compute_covered_area(polygons, min_coverage: int) -> float:
    """Return the area covered by at least ``min_coverage`` polygons, summed over vertical slabs without crossings."""
    endpoints = [get_edge_endpoints(rings) for rings in polygons]
    starts, ends = (np.concatenate(arrays) for arrays in zip(*endpoints))
    polygon_ids = np.repeat(
        np.arange(len(polygons)), [len(edge_starts) for edge_starts, _ in endpoints]
    )
    slab_bounds = [starts.real] + [
        a.real + (b - a).real * find_edge_intersections(a, b, starts, ends)
        for a, b in zip(starts, ends)
        if a != b
    ]
    total = 0.0
    for west, east in pairwise(np.unique(np.concatenate(slab_bounds))):
        x = (west + east) / 2
        active_edges = np.flatnonzero((starts.real > x) != (ends.real > x))
        delta = ends[active_edges] - starts[active_edges]
        heights = (
            starts[active_edges].imag
            + (x - starts[active_edges].real) * delta.imag / delta.real
        )
        order = np.argsort(heights)
        active_polygons = set()
        for polygon_id, gap in zip(
            polygon_ids[active_edges[order]].tolist(), np.diff(heights[order]).tolist()
        ):
            active_polygons ^= {polygon_id}
            total += (east - west) * gap * (len(active_polygons) >= min_coverage)
    return float(total)


def get_cell_boundary(cell: int) -> np.ndarray:
    vertices, _ = hexagons.outlines(np.array([cell]))
    return np.concatenate([vertices, vertices[:1]])


def find_candidate_cells(rings, resolution: int) -> list[int]:
    """Return all cells whose bounding box intersects that of the geometry."""
    box, (min_side, max_side) = bounds(rings), hexagons.side_length_range(resolution)
    margin = 2 * max_side / math.cos(math.radians(box[1]))
    sample_points = np.mgrid[
        box[0] - margin : box[2] + margin : min_side,
        box[1] - margin : box[3] + margin : min_side,
    ]
    cells = np.unique(hexagons.cells_at(sample_points.reshape(2, -1).T, resolution))
    vertices, counts = hexagons.outlines(cells)
    boundaries = np.split(vertices, np.cumsum(counts))
    return [
        cell
        for cell, boundary in zip(cells.tolist(), boundaries)
        if boxes_intersect(box, bounds([boundary]))
    ]


def compute_line_chips(lines, resolution: int) -> dict[int, tuple[float, float, float]]:
    """Return the length and centroid of a line within each cell that it passes through."""
    chips = {}
    for cell in find_candidate_cells(lines, resolution):
        lengths, midpoints, (inside,) = split_lines_by_polygons(
            lines, [[get_cell_boundary(cell)]]
        )
        if inside.any():
            chips[cell] = (
                float(lengths[inside].sum()),
                *np.average(midpoints[inside], 0, lengths[inside]).tolist(),
            )
    return chips


def compute_polygon_chips(
    parts, resolution: int
) -> dict[int, tuple[bool, float, float, float]]:
    """For each cell a polygon overlaps, return whether it is fully covered and the intersection's area and centroid."""
    chips = {}
    for cell in find_candidate_cells(sum(parts, []), resolution):
        window = get_cell_boundary(cell)
        origin = window[0]
        area, *moments = compute_moments(
            [
                [clip_to_convex(ring - origin, window - origin) for ring in part]
                for part in parts
            ]
        )
        coverage = area / compute_area([[window]])
        if coverage > 1e-11:
            chips[cell] = (
                bool(coverage > 1 - 1e-11),
                float(area),
                *(origin + np.array(moments) / area).tolist(),
            )
    return chips


def parent(cell: int, resolution: int) -> int:
    return cell & ~(15 << 52) | resolution << 52 | (1 << 3 * (15 - resolution)) - 1


def find_connected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, components = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components


def compute_shortest_distances(edges) -> dict:
    """Compute shortest distances with Bellman-Ford relaxation over ``(a, b, cost, is_source)`` edges."""
    distances = {node: math.inf for edge in edges for node in edge[:2]} | {
        node: 0.0 for edge in edges if edge[3] for node in edge[:2]
    }
    while updates := [
        (dst, distances[src] + cost)
        for a, b, cost, _ in edges
        for src, dst in ((a, b), (b, a))
        if distances[src] + cost < distances[dst]
    ]:
        distances |= dict(sorted(updates, key=lambda update: -update[1]))
    return {
        node: None if math.isinf(distance) else distance
        for node, distance in distances.items()
    }


def run_dbscan(
    keys: list[int], xy: np.ndarray, radius: float, min_points: int
) -> list[tuple]:
    order = np.argsort(xy[:, 0])
    keys, xy = np.array(keys)[order], xy[order]
    ranges = zip(
        np.searchsorted(xy[:, 0], xy[:, 0] - 2 * radius),
        np.searchsorted(xy[:, 0], xy[:, 0] + 2 * radius),
    )
    neighbours = {
        key: keys[start:stop][
            np.square(xy[start:stop] - point).sum(axis=1) <= radius**2
        ].tolist()
        for key, point, (start, stop) in zip(keys.tolist(), xy, ranges)
    }
    core = {key for key in neighbours if len(neighbours[key]) >= min_points}
    labels = find_connected_components(
        (key, other) for key in core for other in neighbours[key] if other in core
    )
    clusters = {
        key: min(
            (labels[other] for other in neighbours[key] if other in core), default=None
        )
        for key in neighbours
    }
    return [
        (key, "core" if key in core else "noise" if label is None else "border", label)
        for key, label in clusters.items()
    ]
