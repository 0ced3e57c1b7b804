"""Tests for dimensions whose new members exceed the broadcast limit."""

from lienhouse.operators import joins
from lienhouse.plans.warehouse.dimensions import PROFILE, get_new_members
from tests.support import frame, make_record, recorded_plans, collect_tuples


def test_shuffles_only_first_record_per_profile(spark, monkeypatch):
    rows = [make_record(n, applicant_age=str(n % 10)) for n in range(60, 160)]
    records = frame(spark, "loan_applications", rows)
    expected = collect_tuples(get_new_members(PROFILE, None, records))

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 500)
    members = get_new_members(PROFILE, None, records)
    with recorded_plans(spark) as plans:
        assert collect_tuples(members) == expected
    assert "BroadcastHashJoin LeftSemi" in plans[-1]


def test_bitmap_prefilter_keeps_all_rows_with_matching_ids(spark, monkeypatch):
    matching_ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    unmatched_ids = [-64, -2, 1, 62, 65, 127, None]
    df = spark.createDataFrame(
        [(n,) for n in 2 * matching_ids + unmatched_ids], "id bigint"
    )
    ids_df = spark.createDataFrame(
        [(n,) for n in [*matching_ids, 0, None]], "id bigint"
    )
    assert sorted(
        row.id for row in joins.prefilter_by_id_bitmap(df, ids_df).collect()
    ) == sorted(2 * matching_ids)

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    assert joins.prefilter_by_id_bitmap(df, ids_df) is df
