"""Unit tests for column expressions, using hand-picked values."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions import clock, columns, geo, text
from tallyhouse.functions.days import ALL_DAYS, DayRange, previous_period_starts
from tests.builders import epoch, jan, utc


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates an expression on column ``x`` for each input value."""

    def evaluate_expression(expression, data_type, *values):
        df = frame(f"x {data_type}", *((value,) for value in values))
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


class TestClock:
    def test_local_day_starts_an_hour_before_utc_midnight(self, evaluate):
        epochs = epoch(9, 22, 59, 59), epoch(9, 23)
        assert evaluate(clock.epoch_day("x"), "bigint", *epochs) == [jan(9), jan(10)]
        assert evaluate(clock.epoch_hour("x"), "bigint", *epochs) == [23, 0]
        assert evaluate(clock.day_start_epoch("x"), "date", jan(10)) == [epoch(9, 23)]

    def test_preserves_timestamp_in_session_timezone_dst_gap(self, evaluate):
        dst_gap_ts = datetime(2024, 3, 10, 2, 30)
        assert evaluate(clock.to_epoch("x"), "timestamp_ntz", dst_gap_ts) == [
            1710037800
        ]
        assert evaluate(clock.from_epoch("x"), "bigint", 1710037800) == [dst_gap_ts]
        assert evaluate(clock.hour_partition("x")[1], "timestamp_ntz", dst_gap_ts) == [
            "02"
        ]

    def test_business_day_ends_at_cutoff(self, evaluate):
        timestamps = utc(10, 17, 59, 59), utc(10, 18)
        days = evaluate(clock.business_day("x", 19), "timestamp_ntz", *timestamps)
        assert days == [jan(10), jan(11)]

    def test_parse_client_epoch_accepts_only_seconds_or_millis(self, evaluate):
        inputs = "1736510400", "1736510400250", "173651040", " 1736510400", None
        assert (
            evaluate(clock.parse_client_epoch("x"), "string", *inputs)
            == [1736510400] * 2 + [None] * 3
        )

    def test_iso_week_key_at_year_boundary(self, evaluate):
        days = date(2019, 12, 30), date(2021, 1, 3), date(2024, 12, 29)
        assert evaluate(clock.iso_week_key("x"), "date", *days) == [
            "202001",
            "202053",
            "202452",
        ]

    @pytest.mark.parametrize(
        ("grain", "apart"), [("day", 8), ("week", 2), ("month", 1)]
    )
    def test_period_number_is_continuous_across_years(self, evaluate, grain, apart):
        sunday_period, monday_period = evaluate(
            clock.period_number("x", grain), "date", date(2024, 12, 29), jan(6)
        )
        assert monday_period - sunday_period == apart

    def test_rejects_unknown_grain(self):
        with pytest.raises(ValueError, match="grain"):
            clock.period_start("x", "fortnight")


class TestDayRange:
    def test_iteration_and_membership(self):
        week = DayRange.ending(jan(15), 7)
        assert list(week) == [jan(day) for day in range(9, 16)]
        assert jan(9) in week and jan(8) not in week and jan(8) in week.and_before()
        assert date.min in ALL_DAYS

    def test_whole_periods_extend_into_adjacent_months(self):
        expanded = DayRange(jan(1), jan(31)).whole_periods()
        assert expanded == DayRange(date(2024, 12, 30), date(2025, 2, 2))

    def test_previous_period_starts_cross_year_boundary(self):
        assert previous_period_starts(jan(8), "week", 2) == [
            date(2024, 12, 30),
            date(2024, 12, 23),
        ]
        assert previous_period_starts(jan(31), "month", 2) == [
            date(2024, 12, 1),
            date(2024, 11, 1),
        ]

    def test_rejects_reversed_bounds_and_unbounded_iteration(self):
        with pytest.raises(ValueError, match="after its end"):
            DayRange(jan(2), jan(1))
        with pytest.raises(ValueError, match="first and a last"):
            list(ALL_DAYS)

    def test_filters_are_half_open(self, evaluate):
        day = DayRange.ending(jan(10))
        boundaries = [(9, 22, 59, 59), (9, 23), (10, 22, 59, 59), (10, 23)]
        expected = [False, True, True, False]
        assert (
            evaluate(day.has_epoch("x"), "bigint", *(epoch(*b) for b in boundaries))
            == expected
        )
        timestamps = [utc(*boundary) for boundary in boundaries]
        assert (
            evaluate(day.has_timestamp("x"), "timestamp_ntz", *timestamps) == expected
        )


class TestColumns:
    def test_decode_accepts_codes_tuples_and_ranges(self, evaluate):
        decoded = columns.decode(
            "x", {1: "one", (2, 4): "even", range(5, 8): "many"}, "other"
        )
        labels = ["one", "even", "many", "other", "other"]
        assert evaluate(decoded, "int", 1, 4, 7, 8, None) == labels

    def test_ratio_is_zero_for_zero_or_null_denominator(self, evaluate):
        assert evaluate(columns.ratio("1", "x"), "int", 4, 0, None) == [0.25, 0.0, 0.0]

    def test_fill_unknown_replaces_null_empty_and_optionally_blank(self, evaluate):
        inputs = None, "", " ", " a"
        assert evaluate(columns.fill_unknown("x"), "string", *inputs) == [
            "-",
            "-",
            " ",
            " a",
        ]
        assert evaluate(columns.fill_unknown("x", blank=True), "string", *inputs) == [
            *"---",
            " a",
        ]


class TestText:
    def test_parse_id_accepts_only_canonical_integers(self, evaluate):
        inputs = "7", "0", "07", " 7", "7\n", "+7", "7.0", "9" * 20
        assert evaluate(text.parse_id("x"), "string", *inputs) == [7, 0] + [None] * 6

    def test_normalises_phone_formats(self, evaluate):
        # Synthetic phone numbers.
        phone_numbers = " +9995551234567 ", "5551234567", "05551234567"
        normalised = evaluate(
            text.normalise_phone("x", "+999"), "string", *phone_numbers
        )
        assert set(normalised) == {"05551234567"}

    def test_reversed_row_key_pads_and_truncates(self, evaluate):
        keys = evaluate(text.reversed_row_key("x"), "bigint", 120, 123456789012345678)
        assert keys == ["0210000000000000", "8765432109876543"]

    def test_rounded_quotient_rounds_half_away_from_zero(self, evaluate):
        assert evaluate(text.rounded_quotient("x", "4"), "int", 1, 2, -2, 10) == [
            0,
            1,
            -1,
            3,
        ]
        assert evaluate(text.rounded_quotient("1", "x"), "int", 0) == [None]

    def test_formats_money_percent_and_duration(self, evaluate):
        assert evaluate(text.format_money("x"), "bigint", 0, 123450) == [
            "0.00",
            "1,234.50",
        ]
        assert evaluate(text.format_percent("1", "x"), "int", 8, 32) == [
            "12.50%",
            "3.13%",
        ]
        durations = evaluate(
            text.format_duration("x"), "bigint", 97323, 3600, 123, 3, 0, None
        )
        assert durations == ["27h:2m:03s", "1h:0m:00s", "2m:03s", "3s", "", ""]

    def test_format_position_uses_six_decimals(self, evaluate):
        result = evaluate(
            text.format_position("5", "x", "-x"), "decimal(10,6)", Decimal("1E-6")
        )
        assert result == ["5_0.000001_-0.000001"]


class TestGeo:
    def test_great_circle_distance(self, evaluate):
        distance = geo.great_circle_metres("0", "0", "0", "x")
        same_point, one_degree, antipodal, missing = evaluate(
            distance, "double", 0.0, 1.0, 180.0, None
        )
        assert (same_point, missing) == (0.0, None)
        assert one_degree == pytest.approx(111_319.49, abs=0.01)
        assert antipodal == pytest.approx(math.pi * geo.EARTH_RADIUS_METRES)

    def test_point_on_shared_edge_matches_only_one_polygon(self, evaluate):
        def make_square(west):
            return [
                {"lat": lat, "lng": west + lng}
                for lat, lng in [(0, 0), (0, 1), (1, 1), (1, 0)]
            ]

        is_inside = geo.point_in_polygon(geo.polygon_edges("x"), lit(0.5), lit(1.0))
        polygon_type = "array<struct<lat double, lng double>>"
        assert evaluate(is_inside, polygon_type, make_square(0), make_square(1)) == [
            False,
            True,
        ]

    def test_hexagon_cell_selects_nearest_centre(self, frame):
        rng = random.Random(1)
        points = [(rng.uniform(-4, 4), rng.uniform(-4, 4)) for _ in range(300)]
        centres = {
            (q, r): (1.5 * r, math.sqrt(3) * (q + r / 2))
            for q in range(-6, 7)
            for r in range(-4, 5)
        }
        points_df = frame("lat double, lng double", *points)
        for lat, lng, cell in points_df.select(
            "*", geo.hexagon_cell("lat", "lng", 1.0)
        ).collect():
            assert tuple(cell) == min(
                centres, key=lambda c: math.dist(centres[c], (lat, lng))
            )
