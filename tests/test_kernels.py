"""Compare executor-side kernels with simple reference implementations on generated input."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from legwork.operators import kernels
from legwork.sources.schemas import DISTANCE_MASTER, Layout
from tests.support import make_arrow_table

POSITIONS = Layout("positions", {"code": "string", "lat": "double", "lon": "double"})
TRIPS = Layout(
    "trips",
    {
        "pnrhash": "int",
        "trip_no": "bigint",
        "n_legs": "bigint",
        "trip_orig": "string",
        "trip_dest": "string",
        "km": "double",
        "linked": "boolean",
    },
)

codes = st.sampled_from("ABCD")
masters = st.dictionaries(
    st.tuples(codes, codes), st.integers(-1, 4).map(float), min_size=10
)
routings = st.lists(
    st.lists(codes | st.sampled_from([None, "?"]), min_size=2, max_size=9),
    min_size=1,
    max_size=4,
)


def reference_trips(stops: list, distances: dict) -> list[list]:
    """Split a journey into trips and return each trip as a list of airports."""
    trips = [stops[:2]]
    for stop in stops[2:]:
        candidate = [*trips[-1], stop]
        leg_kms = [distances.get(leg) for leg in zip(candidate, candidate[1:])]
        direct_km = distances.get((candidate[0], stop))
        if (
            stop != candidate[0]
            and None not in [*leg_kms, direct_km]
            and sum(leg_kms) <= 1.5 * direct_km
        ):
            trips[-1] = candidate
        else:
            trips.append(candidate[-2:])
    return trips


@settings(max_examples=300, deadline=None, derandomize=True)
@given(masters, routings, st.integers(1, 5))
def test_trip_segmentation_is_independent_of_batch_boundaries(
    distances, journeys, batch_size
):
    legs = [
        (booking, int(position == 0), 1, *leg, distances.get(leg), position > 0)
        for booking, stops in enumerate(journeys)
        for position, leg in enumerate(zip(stops, stops[1:]))
    ]
    distance_master = make_arrow_table(
        DISTANCE_MASTER, [(*pair, distance) for pair, distance in distances.items()]
    )
    lookup = kernels.PairDistanceLookup(
        distance_master, make_arrow_table(POSITIONS, []), radius_km=1.0
    )
    trips = pa.Table.from_batches(
        kernels.segment_trips(
            make_arrow_table(TRIPS, legs).to_batches(batch_size), lookup, 1.5
        )
    )
    assert [tuple(trip.values())[:5] for trip in trips.to_pylist()] == [
        (booking, trip_no, len(trip) - 1, trip[0], trip[-1])
        for booking, stops in enumerate(journeys)
        for trip_no, trip in enumerate(reference_trips(stops, distances), 1)
    ]


def test_route_markets_minimizes_distance_and_legs_separately_and_returns_null_if_unreachable():
    graph = kernels.RouteGraph(
        make_arrow_table(
            DISTANCE_MASTER, [("A", "B", 1.0), ("B", "C", 1.0), ("A", "C", 5.0)]
        )
    )
    markets = pa.record_batch(
        {"od_orig": ["A", "C", "A", "X"], "od_dest": ["C", "A", "Y", "Y"]}
    )
    (routes,) = kernels.route_markets([markets], graph)
    assert routes["shortest_km"].to_pylist() == [2.0, None, None, None]
    assert routes["fewest_legs"].to_pylist() == [1, None, None, None]
