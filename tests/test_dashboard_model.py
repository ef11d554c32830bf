"""Tests for the dashboard model's dimension tables."""

from tenderlake.operators.frames import create_literal_df
from tenderlake.plans.dashboard_model import DIMENSIONS, _build_dimension_members
from tests.comparing import assert_same_rows


def test_dimension_members_use_latest_values_without_sorting_fact_rows(spark, capsys):
    rows = [
        (1, "B", None, "2024-01-01"),
        (1, "A", "SOUTH", "2024-01-02"),
        (1, "A", "NORTH", "2024-01-02"),
        (1, "B", None, "2024-01-03"),
        (1, None, None, "2024-01-04"),
        (None, "C", "EAST", "2024-01-01"),
    ]
    lines_df = create_literal_df(
        spark, rows * 2, "buyer bigint, buyer_name string, region string, day date"
    )
    members_df = _build_dimension_members(lines_df, DIMENSIONS[0])
    members_df.explain()
    assert "HashAggregate" in capsys.readouterr().out.rpartition("Sort ")[2]
    assert_same_rows(members_df, [(1, "1", "B", "NORTH"), (-1, "unknown", None, None)])
