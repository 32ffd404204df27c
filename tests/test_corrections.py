"""Test distance revisions and leg change history on small, hand-verifiable cases."""

import datetime as dt

from legwork.operators.changes import build_change_history
from legwork.operators.revisions import join_distances_as_of
from legwork.plans.report import true_od_report_current
from legwork.sources.schemas import DISTANCE_REVISIONS, LEGS, SEGMENT_CHANGES
from tests.support import (
    make_df,
    utc_timestamp,
    make_masters,
    collect_sorted_rows,
    write_dataset,
)


def test_as_of_join_uses_latest_effective_revision_including_withdrawals(either_plan):
    march = dt.date(2024, 3, 1)
    may = dt.date(2024, 5, 1)
    revisions = [
        (1, "A", "B", None, may),
        (3, "A", "B", 30.0, march),
        (2, "A", "B", 20.0, march),
        (4, "A", "B", 40.0),
    ]
    days = [
        "2024-02-29",
        "2024-03-01",
        "2024-04-30",
        "2024-05-01",
        "2030-01-01",
        "2024-3-5",
    ]
    legs = [("b", seq, "A", "B", "EY", day) for seq, day in enumerate(days)] + [
        ("b", 6, "B", "A", "EY", days[2])
    ] * 2
    published = (
        make_masters(either_plan, [("A", "B", 11.0), ("A", "B", 10.0)])
        .distances()
        .published
    )
    revisions = make_df(either_plan, DISTANCE_REVISIONS, revisions)
    joined_df = join_distances_as_of(
        make_df(either_plan, LEGS, legs), published, revisions
    )
    assert collect_sorted_rows(
        joined_df, "seg_seq_nbr", "revision_id", "published_km"
    ) == [
        *[(0, None, 10.0), (1, 3, 30.0), (2, 3, 30.0), (3, 1, None), (4, 1, None)],
        *[(5, None, 10.0), (6, None, None), (6, None, None)],
    ]


def test_next_valid_change_closes_version_with_ties_broken_by_id(either_plan):
    jan_1, jan_2, jan_3 = (utc_timestamp(f"2024-01-0{day}") for day in (1, 2, 3))
    change_log = [
        (9, jan_1, "I"),
        (9, jan_1, "I"),
        (5, jan_2, "U"),
        (4, jan_2, "U"),
        (6, jan_2, "u"),
        (1, jan_3, "D"),
    ]
    changes = [
        (*change, "b", 1, "A", "B") for change in [*change_log, (2, jan_3, "I")]
    ] + [(7, jan_2, "D", "b", 2)]
    history = build_change_history(make_df(either_plan, SEGMENT_CHANGES, changes))
    periods = (
        history.select("change_id", "valid_from", "valid_to", "ended_by")
        .toArrow()
        .to_pylist()
    )
    assert sorted(tuple(period.values()) for period in periods) == [
        (2, jan_3, None, None),
        (4, jan_2, jan_2, "U"),
        (5, jan_2, jan_3, "D"),
        (9, jan_1, jan_2, "U"),
    ]


def test_current_report_excludes_duplicate_and_superseded_legs(spark, tmp_path):
    earlier = utc_timestamp("2023-12-01")
    later = utc_timestamp("2023-12-02")
    legs = [("b", 1, "A", "B", "EY", None, earlier)] * 2 + [
        ("b", 2, "B", "Z", "EY", None, None)
    ]
    legs += [("b", 2, "B", "C", carrier, None, later) for carrier in ("K2", "K1")]
    published = [("A", "B", 100.0), ("B", "C", 100.0), ("A", "C", 150.0)]
    data_dir = write_dataset(
        tmp_path, {"pnr_segments": legs, "distance_master": published}
    )
    report = true_od_report_current(spark, data_dir)
    assert collect_sorted_rows(report, "true_od", "journey_operating") == [
        ("A-C", "AEY B K2 C"),
        ("B-C", "AEY B K2 C"),
    ]
