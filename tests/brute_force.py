"""Brute-force reference implementations of the algorithms, for small synthetic inputs."""

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import count

from tests.support import MAY_1


def judge(readings: list[dict]) -> dict[int, tuple[bool, float | None]]:
    """Validate readings and return ``(is_valid, speed)`` by ``seq``. Dates must be 1 May or unparseable."""

    def get_event_time(row: dict) -> float:
        return row["act_time"] if row["opd_date"].upper() == MAY_1 else math.inf

    def compute_speed(earlier: dict | None, later: dict | None) -> float | None:
        if not earlier or not later or get_event_time(later) == math.inf:
            return None
        if earlier["meters"] is None or later["meters"] is None:
            return None
        metres = later["meters"] - earlier["meters"]
        seconds = get_event_time(later) - get_event_time(earlier)
        result = metres / seconds if seconds else metres * math.inf
        return None if math.isnan(result) else result

    def get_dedup_key(row: dict) -> tuple:
        return row["vehicle_id"], row["opd_date"], row["act_time"]

    key_counts = Counter(map(get_dedup_key, readings))
    trips = defaultdict(list)
    results = {}
    for row in sorted(readings, key=lambda row: (get_event_time(row), row["seq"])):
        trips[row["vehicle_id"], row["event_no_trip"]].append(row)
    for trip_key, rows in trips.items():
        for prev_row, row, next_row in zip([None, *rows], rows, [*rows[1:], None]):
            speed_from_prev = compute_speed(prev_row, row)
            speed = (
                compute_speed(row, next_row)
                if speed_from_prev is None
                else speed_from_prev
            )
            is_invalid = (
                row["gps_latitude"] is None
                or row["gps_satellites"] < 3
                or (row["meters"] or 0) < 0
                or (speed or 0) > 40
                or key_counts[get_dedup_key(row)] > 1
                or (
                    prev_row is not None
                    and get_event_time(prev_row) == get_event_time(row) != math.inf
                )
            )
            results[row["seq"]] = (
                (False, None) if None in trip_key else (not is_invalid, speed)
            )
    return results


def get_valid_speeds(readings: list[dict]) -> dict[int, float | None]:
    """Return the speed of each valid reading, keyed by ``seq``."""
    return {
        seq: speed for seq, (is_valid, speed) in judge(readings).items() if is_valid
    }


def clean_repeatedly(readings: list[dict]) -> list[tuple]:
    """Clean until convergence; return each reading's ``seq``, rejecting pass (or None) and last speed."""
    all_rejected = []
    for pass_no in count(1):
        results = judge(readings)
        rejected = [
            (seq, pass_no, speed)
            for seq, (is_valid, speed) in results.items()
            if not is_valid
        ]
        if not rejected:
            return all_rejected + [
                (seq, None, speed) for seq, (_, speed) in results.items()
            ]
        all_rejected += rejected
        readings = [row for row in readings if results[row["seq"]][0]]


def douglas_peucker(track: list[dict], tolerance: float = 10) -> list[dict]:
    """Simplify one trip's track and return the retained points. The input must be sorted by time."""
    if len(track) <= 2:
        return track
    first, *interior, last = [
        complex(p["longitude"] * 78_000, p["latitude"] * 111_000) for p in track
    ]

    def distance_to_segment(point: complex) -> float:
        projection = ((point - first) / (last - first)).real if last != first else 0
        return abs(point - first - min(max(projection, 0), 1) * (last - first))

    distances = [distance_to_segment(point) for point in interior]
    if max(distances) <= tolerance:
        return [track[0], track[-1]]
    split_index = distances.index(max(distances)) + 1
    return douglas_peucker(track[: split_index + 1])[:-1] + douglas_peucker(
        track[split_index:]
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_jaccard_similarities(points: list[dict]) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of the visited grid cells for each pair of distinct trips."""
    cells = defaultdict(set)
    for p in points:
        cells[p["trip_id"]].add(
            (math.floor(p["latitude"] * 500), math.floor(p["longitude"] * 500))
        )
    return {
        (a, b): len(cells[a] & cells[b]) / len(cells[a] | cells[b])
        for a in cells
        for b in cells
        if a != b
    }
