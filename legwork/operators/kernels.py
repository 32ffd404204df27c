"""Vectorized kernels for two iterative algorithms: trip segmentation and shortest-path search.

This module is serialized by value to executors, so it must not import anything from the rest of the library.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class AirportIndex:
    """Zero-based IDs for the airport codes in the given columns. Unknown codes map to the last ID, ``count - 1``."""

    def __init__(self, *columns: pa.ChunkedArray):
        chunks = [chunk for column in columns for chunk in column.chunks]
        self.codes = pc.unique(pa.chunked_array(chunks, columns[0].type))
        self.count = len(self.codes) + 1

    def of(self, codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return (
            pc.index_in(codes, self.codes)
            .fill_null(self.count - 1)
            .to_numpy()
            .astype(np.int64)
        )


class PairDistanceLookup:
    """Lookup of published distances by airport ID pair, with great-circle distance as the fallback."""

    def __init__(self, published: pa.Table, positions: pa.Table, radius_km: float):
        (origs, dests, km), (position_codes, lats, lons) = (
            published.columns,
            positions.columns,
        )
        self.airports = AirportIndex(origs, dests, position_codes)
        pair_keys = self.airports.of(origs) * self.airports.count + self.airports.of(
            dests
        )
        order = np.argsort(pair_keys)
        # Append a sentinel greater than every pair key so that binary searches need no bounds check.
        self.pairs = np.append(pair_keys[order], self.airports.count**2)
        self.km = np.append(km.to_numpy()[order], np.nan)
        self.points = np.full((2, self.airports.count), np.nan)
        self.points[:, self.airports.of(position_codes)] = (
            lats.to_numpy(),
            lons.to_numpy(),
        )
        self.radius_km = radius_km

    def __call__(
        self, origs: np.ndarray, dests: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and a mask of which are known. A published NaN counts as known."""
        lookup_keys = origs * self.airports.count + dests
        indices = np.searchsorted(self.pairs, lookup_keys)
        is_published = self.pairs[indices] == lookup_keys
        start = self.points[:, origs]
        end = self.points[:, dests]
        lat_term, lon_term = np.sin(np.radians(end - start) / 2) ** 2
        haversine = (
            lat_term
            + np.cos(np.radians(start[0])) * np.cos(np.radians(end[0])) * lon_term
        )
        great_circle = 2 * self.radius_km * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
        return np.where(
            is_published, self.km[indices], great_circle
        ), is_published | ~np.isnan(great_circle)


def _compute_candidate_trips(
    legs: pa.RecordBatch, distance_lookup: PairDistanceLookup, max_circuity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive end index and distance of a trip starting at each leg, extending all trips at once."""
    origs, dests = (
        distance_lookup.airports.of(legs[column])
        for column in ("trip_orig", "trip_dest")
    )
    km = legs["km"].to_numpy(zero_copy_only=False)
    linked = np.append(legs["linked"].to_numpy(zero_copy_only=False), False)
    ends = np.arange(1, len(legs) + 1)
    trip_km = km.copy()
    active = np.flatnonzero(linked[1:])
    while active.size:
        trip_origs = origs[active]
        next_dests = dests[ends[active]]
        direct_km, is_known = distance_lookup(trip_origs, next_dests)
        with np.errstate(invalid="ignore"):
            extended_km, max_km = (
                trip_km[active] + km[ends[active]],
                max_circuity * direct_km,
            )
        # Match Spark's comparison semantics, where NaN is greater than any other number.
        can_extend = (
            is_known
            & (next_dests != trip_origs)
            & ((extended_km <= max_km) | np.isnan(max_km))
        )
        active = active[can_extend]
        trip_km[active], ends[active] = extended_km[can_extend], ends[active] + 1
        active = active[linked[ends[active]]]
    return ends, trip_km


def _find_trip_boundaries(ends: np.ndarray) -> np.ndarray:
    """Return the boundaries 0, ``ends[0]``, ``ends[ends[0]]``, ..., ``len(ends)`` using pointer doubling."""
    boundaries = np.array([0])
    jumps = np.append(ends, len(ends))
    while boundaries[-1] < len(ends):
        boundaries = np.append(boundaries, jumps[boundaries])
        jumps = jumps[jumps]
    return np.unique(boundaries)


def _merge_into_trips(
    legs: pa.RecordBatch, distance_lookup: PairDistanceLookup, max_circuity: float
) -> pa.RecordBatch:
    ends, trip_km = _compute_candidate_trips(legs, distance_lookup, max_circuity)
    boundaries = _find_trip_boundaries(ends)
    first_legs = legs.take(boundaries[:-1])
    trip_indices = np.arange(len(boundaries) - 1)
    input_trip_numbers = first_legs["trip_no"].to_numpy()
    last_numbered_indices = np.maximum.accumulate(
        np.where(input_trip_numbers > 0, trip_indices, 0)
    )
    merged = {
        "trip_dest": legs["trip_dest"].take(boundaries[1:] - 1),
        "n_legs": np.add.reduceat(legs["n_legs"].to_numpy(), boundaries[:-1]),
        "km": trip_km[boundaries[:-1]],
        "trip_no": input_trip_numbers[last_numbered_indices]
        + trip_indices
        - last_numbered_indices,
    }
    return pa.record_batch(
        dict(zip(legs.column_names, first_legs.columns)) | merged, legs.schema
    )


def segment_trips(
    batches: Iterable[pa.RecordBatch],
    distance_lookup: PairDistanceLookup,
    max_circuity: float,
) -> Iterator[pa.RecordBatch]:
    """Merge sorted legs into trips, carrying only the open trip between batches.

    Input legs use the trip schema. A leg can merge with the previous one only if ``linked`` is true. Its
    ``trip_no`` must be 1 at the start of a journey and 0 otherwise.
    """
    open_trip = []
    for batch in filter(len, batches):
        trips = _merge_into_trips(
            pa.concat_batches([*open_trip, batch]), distance_lookup, max_circuity
        )
        open_trip = [trips[-1:]]
        yield trips[:-1]
    yield from open_trip


class RouteGraph:
    """Directed graph of (origin, destination, km) edges, sorted by origin in compressed sparse row (CSR) format."""

    def __init__(self, edges: pa.Table):
        origs, dests, km = edges.columns
        self.airports = AirportIndex(origs, dests)
        origin_ids = self.airports.of(origs)
        order = np.argsort(origin_ids, kind="stable")
        self.heads = self.airports.of(dests)[order]
        self.km = km.to_numpy()[order]
        self.first_link = np.searchsorted(
            origin_ids[order], np.arange(self.airports.count + 1)
        )

    def costs_from(self, origin: int, edge_costs: np.ndarray) -> np.ndarray:
        """Return the shortest-path cost from ``origin`` to each airport, or NaN if it is unreachable."""
        costs = np.full(self.airports.count, np.inf)
        costs[origin], frontier = 0, np.array([origin])
        while frontier.size:
            offsets = self.first_link[frontier]
            out_degrees = self.first_link[frontier + 1] - offsets
            edge_indices = np.repeat(
                offsets - np.cumsum(out_degrees) + out_degrees, out_degrees
            ) + np.arange(out_degrees.sum())
            previous_costs = costs.copy()
            np.minimum.at(
                costs,
                self.heads[edge_indices],
                np.repeat(costs[frontier], out_degrees) + edge_costs[edge_indices],
            )
            frontier = np.flatnonzero(costs < previous_costs)
        # Airports with no edges share the last ID. Reset its cost so they do not appear reachable from each other.
        costs[-1] = np.inf
        return np.where(np.isinf(costs), np.nan, costs)


def route_markets(
    batches: Iterable[pa.RecordBatch], graph: RouteGraph
) -> Iterator[pa.RecordBatch]:
    """Add ``shortest_km`` and ``fewest_legs`` to markets, with one search per origin and measure."""
    measures = {
        "shortest_km": (graph.km, pa.float64()),
        "fewest_legs": (np.ones_like(graph.km), pa.int32()),
    }
    for markets in batches:
        origs = graph.airports.of(markets["od_orig"])
        dests = graph.airports.of(markets["od_dest"])
        for name, (edge_costs, arrow_type) in measures.items():
            costs = np.empty(len(markets))
            for origin in np.unique(origs):
                origin_mask = origs == origin
                costs[origin_mask] = graph.costs_from(origin, edge_costs)[
                    dests[origin_mask]
                ]
            markets = markets.append_column(
                name, pa.array(costs, mask=np.isnan(costs)).cast(arrow_type)
            )
        yield markets
