"""Reference track and graph algorithms. A position fix has ``mmsi``, ``event_ts``, ``latitude`` and ``longitude``."""

import math
from collections import Counter, defaultdict
from itertools import groupby


def haversine_km(a, b):
    lat_a = math.radians(a["latitude"])
    lat_b = math.radians(b["latitude"])
    delta_lon = math.radians(b["longitude"] - a["longitude"])
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def seconds_between(a, b):
    return (b["event_ts"] - a["event_ts"]).total_seconds()


def group_by_vessel(fixes):
    sorted_fixes = sorted(fixes, key=lambda fix: (fix["mmsi"], fix["event_ts"]))
    return [
        list(vessel_fixes)
        for _, vessel_fixes in groupby(sorted_fixes, key=lambda fix: fix["mmsi"])
    ]


def _wrap_degrees(degrees):
    return (
        degrees - 360 if degrees > 180 else degrees + 360 if degrees < -180 else degrees
    )


def _deviation_km(start, fix, end):
    fraction = seconds_between(start, fix) / seconds_between(start, end)
    latitude = start["latitude"] + (end["latitude"] - start["latitude"]) * fraction
    longitude = _wrap_degrees(
        start["longitude"]
        + _wrap_degrees(end["longitude"] - start["longitude"]) * fraction
    )
    return haversine_km({"latitude": latitude, "longitude": longitude}, fix)


def _simplify_span(span):
    deviations = [_deviation_km(span[0], fix, span[-1]) for fix in span[1:-1]]
    if max(deviations, default=0) <= 0.1:
        return []
    split_index = deviations.index(max(deviations)) + 1
    return [
        *_simplify_span(span[: split_index + 1]),
        span[split_index],
        *_simplify_span(span[split_index:]),
    ]


def simplify(fixes):
    simplified = []
    for vessel_fixes in group_by_vessel(fixes):
        segment_starts = [
            n
            for n in range(len(vessel_fixes))
            if n == 0 or seconds_between(vessel_fixes[n - 1], vessel_fixes[n]) >= 1800
        ]
        for segment_no, (start, end) in enumerate(
            zip(segment_starts, [*segment_starts[1:], len(vessel_fixes)]), 1
        ):
            segment = vessel_fixes[start:end]
            simplified += [
                fix | {"segment_no": segment_no}
                for fix in [segment[0], *_simplify_span(segment), *segment[1:][-1:]]
            ]
    return simplified


def split_tracks(fixes):
    def can_extend_track(last_fix, fix):
        knots = (
            haversine_km(last_fix, fix)
            / 1.852
            / (seconds_between(last_fix, fix) / 3600)
        )
        return seconds_between(last_fix, fix) < 21600 and (
            haversine_km(last_fix, fix) <= 2 or knots <= 102.2
        )

    labelled = []
    for vessel_fixes in group_by_vessel(fixes):
        tracks = []
        for fix in vessel_fixes:
            if candidates := [
                track for track in tracks if can_extend_track(track[-1], fix)
            ]:
                min(candidates, key=lambda track: haversine_km(track[-1], fix)).append(
                    fix
                )
            else:
                tracks.append([fix])
        for track_no, track in enumerate(tracks, 1):
            labelled += [
                fix | {"track_no": track_no, "track_fix_count": len(track)}
                for fix in track
            ]
    return labelled


def components(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = start
                frontier += neighbours[node]
    return component_ids


def contains(polygon, fix):
    if (
        not polygon
        or len(polygon) < 3
        or any(vertex is None or None in vertex.values() for vertex in polygon)
    ):
        return False
    y, crossings = fix["latitude"], 0
    for a, b in zip(polygon, [*polygon[1:], polygon[0]]):
        if (a["latitude"] > y) != (b["latitude"] > y):
            delta_lon = b["longitude"] - a["longitude"]
            delta_lat = b["latitude"] - a["latitude"]
            x = a["longitude"] + (y - a["latitude"]) * delta_lon / delta_lat
            crossings += x > fix["longitude"]
    return crossings % 2 == 1


def page_rank(nodes, edges):
    out_degree, ranks = Counter(source for source, _ in edges), dict.fromkeys(
        nodes, 1 / len(nodes)
    )
    for _ in range(300):
        dangling_share = sum(
            ranks[node] for node in nodes if not out_degree[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for source, target in edges:
            contributions[target] += ranks[source] / out_degree[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return ranks
