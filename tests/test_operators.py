"""Test operators against hand-computed results and brute-force implementations."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    inline,
    lead,
    rank,
    row_number,
    struct,
)

from tallyhouse.functions.clock import WEEK
from tallyhouse.functions.days import DayRange
from tallyhouse.operators import (
    activity,
    alerts,
    changelog,
    cubes,
    funnels,
    hierarchy,
    joins,
    nested,
    ordering,
    quality,
    series,
    spatial,
)
from tests.builders import jan
from tests.comparison import rows

CDC_LOG_SCHEMA = (
    "k int, v string, __ts_ms bigint, __file string, __pos string, __deleted string"
)


class TestOrdering:
    @pytest.fixture
    def events(self, frame):
        rng = random.Random(3)
        records = [
            (rng.choice([1, 1, 1, 2, 3]), rng.randrange(90), n) for n in range(200)
        ]
        return frame("k int, t int, id int", *records)

    @pytest.mark.parametrize("block", ["t div 7", "(t * 3 + id % 3) div 4", "0"])
    def test_ranks_match_window_functions_when_ties_span_blocks(self, events, block):
        scores_df = events.selectExpr(
            "nullif(k, 3) AS k", "nullif(t div 3, 5) AS t", "id"
        )
        window = Window.partitionBy("k").orderBy(desc("t"))
        ranks = rank().over(window), dense_rank().over(window)
        expected_df = scores_df.select(
            "*", *ranks, F.count("*").over(Window.partitionBy("k"))
        )
        assert rows(ordering.with_ranks(scores_df, ["k"], "t", block)) == rows(
            expected_df
        )

    @pytest.mark.parametrize("width", [1, 7, 1000])
    def test_next_row_is_independent_of_block_size(self, events, width):
        expected_next_id = lead("id").over(Window.partitionBy("k").orderBy("t", "id"))
        result_df = ordering.with_next_row(
            events, ["k"], ["t", "id"], f"t div {width}", ["id"]
        )
        assert rows(result_df, "id", "next.id") == rows(
            events.select("id", expected_next_id)
        )

    @pytest.mark.parametrize("limit", [None, 50])
    def test_row_numbers_match_window_function(self, events, limit):
        window = Window.partitionBy("k")
        expected_df = events.select(
            "id",
            row_number().over(window.orderBy("t", "id")).alias("n"),
            F.count("*").over(window),
        )
        numbered_df = ordering.with_row_number(
            events, ["k"], ["t", "id"], "t div 7", "n", limit
        )
        assert rows(numbered_df, "id", "n", "group_size") == rows(
            expected_df.filter(f"n <= {limit or 200}")
        )


class TestChangelog:
    @pytest.mark.parametrize(
        ("deletes", "expected"),
        [
            ("apply", [(1, "tenth"), (3, "back")]),
            ("skip", [(1, "tenth"), (2, "alive"), (3, "back")]),
            ("keep", [(1, "tenth"), (2, "gone"), (3, "back")]),
        ],
    )
    def test_delete_modes(self, frame, deletes, expected):
        log_df = frame(
            CDC_LOG_SCHEMA,
            (1, "ninth", 5, "f", "9", "false"),
            (1, "tenth", 5, "f", "10", "false"),
            (2, "alive", 5, "f", "1", "false"),
            (2, "gone", 6, "f", "2", "true"),
            (3, "gone", 5, "f", "9", "true"),
            (3, "back", 5, "g", "1", "false"),
        )
        assert rows(changelog.compact(log_df, ["k"], deletes), "k", "v") == expected

    def test_changes_take_precedence_over_snapshot(self, frame):
        snapshot_df = frame("k int, v string", (1, "dumped"), (2, "dumped"))
        log_df = changelog.bootstrap_from_snapshot(
            frame(CDC_LOG_SCHEMA, (1, "changed", 5, "f", "1", "false")), snapshot_df, 5
        )
        assert rows(changelog.compact(log_df, ["k"]), "k", "v") == [
            (1, "changed"),
            (2, "dumped"),
        ]

    def test_key_range_filter_keeps_all_versions_of_matching_keys(self, frame):
        log_df = frame("k int, day int", (1, 1), (2, 2), (2, 3), (3, 3))
        assert rows(changelog.filter_to_key_range(log_df, "k", col("day") == 2)) == [
            (2, 2),
            (2, 3),
        ]
        assert rows(changelog.filter_to_key_range(log_df, "k", col("day") == 9)) == []


class TestJoins:
    def test_null_join_keys_do_not_match(self, frame):
        facts_df = frame("k int", (1,), (2,), (None,))
        dimension_df = frame("k int, name string", (1, "one"), (None, "nobody"))
        assert rows(joins.enrich(facts_df, dimension_df, ["k"])) == [
            (None, None),
            (1, "one"),
            (2, None),
        ]

    def test_flag_matches_does_not_duplicate_rows(self, frame):
        flagged_df = joins.flag_matches(
            frame("k int", (1,), (2,)), frame("k int", (1,), (1,)), ["k"], "f"
        )
        assert rows(flagged_df) == [(1, True), (2, False)]

    def test_combine_summaries_keeps_all_keys(self, frame):
        left_df = frame("k int, a int", (1, -5), (None, 1))
        right_df = frame("k int, b string", (2, "x"), (None, "y"))
        assert rows(joins.combine_summaries(["k"], left_df, right_df)) == [
            (None, 1, "y"),
            (1, -5, None),
            (2, 0, "x"),
        ]

    def test_latest_before_excludes_same_day_events(self, frame):
        days_df = frame("k int, dt date", (1, jan(1)), (1, jan(5)), (1, jan(6)))
        events_df = frame(
            "k int, dt date, v int", (1, jan(1), 10), (1, jan(5), 50), (2, jan(2), 99)
        )
        assert rows(joins.with_latest_before(days_df, events_df, "k", "v"), "v") == [
            (None,),
            (10,),
            (50,),
        ]


class TestCubes:
    def test_null_dimension_is_distinct_from_total(self, frame):
        sales_df = frame("dt int, city string", (1, None), (1, "a"))
        cube_df = cubes.build_additive_cube(
            sales_df, ["dt"], {"city": "ALL"}, {"n": "count(*)"}
        )
        assert rows(cube_df) == [(1, None, 1), (1, "ALL", 2), (1, "a", 1)]

    def test_total_counts_distinct_entities(self, frame):
        visits_df = frame(
            "dt int, city string, who int", (1, "a", 7), (1, "b", 7), (1, "b", None)
        )
        counts = {"users": "true", "in_a": "city = 'a'"}
        sums = {"visits": "count(*)"}
        cube_df = cubes.build_distinct_cube(
            visits_df, ["dt"], {"city": "ALL"}, "who", counts, sums
        )
        assert rows(cube_df) == [
            (1, "ALL", 1, 1, 3),
            (1, "a", 1, 1, 1),
            (1, "b", 1, 0, 2),
        ]


class TestNested:
    def test_parse_json_drops_malformed_records(self, frame):
        # Synthetic, deliberately malformed JSON strings.
        malformed = [
            '{"a": 1',
            '{"a": 1, "b": "x',
            '{"a": 1}}',
            '{"a": 1} x',
            '{"a": 1}{"a": 2}',
            "{'a': 1}",
            '{"a": 1,}',
            '{"a": 1, "b": [1,]}',
            '{"a": 1, "b": NaN}',
            "",
            None,
            '{"a":1},"b":2',
            '{"a":1},"value":{"a":2}',
            '{"a":1}},"b":{"c":1',
            '{"a":1}}}',
        ]
        json_df = frame(
            "t string", (' {"a": 7, "b": {"c": []}}\n',), *((t,) for t in malformed)
        )
        assert rows(nested.parse_json(json_df, "t", "a int"), "a") == [(7,)]

    def test_zip_shortest_truncates_to_shorter_array(self, frame):
        arrays_df = frame(
            "a array<int>, b array<int>", ([1, 2, 3], [7, 8]), ([1], []), ([1], None)
        )
        assert rows(arrays_df.select(inline(nested.zip_shortest("a", "b")))) == [
            (1, 7),
            (2, 8),
        ]

    def test_unwraps_extended_json_at_any_depth(self, frame):
        schema = "owner struct<ids array<struct<`$oid` string>>, photo struct<`$binary` string>>"
        documents_df = frame(
            schema, ({"ids": [{"$oid": "a"}], "photo": {"$binary": "AP8="}},), (None,)
        )
        assert rows(nested.unwrap_documents(documents_df)) == [
            (None,),
            ((["a"], b"\x00\xff"),),
        ]


class TestSeries:
    def test_missing_dates_do_not_shift_comparison_periods(self, frame):
        daily_df = frame(
            "k int, dt date, n int", (1, jan(1), 8), (1, jan(8), 4), (1, jan(10), 3)
        )
        result_df = daily_df.select(
            "dt",
            series.relative_change_since("n", ["k"], 1),
            series.relative_change_since("n", ["k"], 7),
            series.weekday_baseline("n", ["k"]),
        )
        assert rows(result_df) == [
            (jan(1), 0, 0, 0),
            (jan(8), 0, -0.5, 2),
            (jan(10), 0, 0, 0),
        ]

    def test_missing_date_does_not_break_streak(self, frame):
        signs = {1: -1, 2: 1, 3: -1, 5: -1, 6: -1, 7: -1}
        daily_df = frame(
            "k int, dt date, n int", *((1, jan(day), n) for day, n in signs.items())
        )
        streaks_df = series.with_streak_length(daily_df, ["k"], "n < 0", 4, "run")
        assert [length for _, length in rows(streaks_df, "dt", "run")] == [
            1,
            0,
            1,
            2,
            3,
            3,
        ]

    def test_longest_streak_ties_resolve_to_earliest(self, frame):
        days = [date(2024, 12, 31), jan(1), jan(1), jan(3), jan(4), jan(9)]
        streaks_df = activity.activity_streaks(
            frame("k int, dt date", *((1, day) for day in days)), "k"
        )
        assert rows(streaks_df) == [(1, 5, 3, 2, date(2024, 12, 31))]


def test_funnel_progress_requires_steps_in_order(frame):
    traces = {
        "whole": [(1, 10), (2, 10), (3, 25)],
        "skipped": [(1, 10), (3, 20)],
        "went back": [(1, 10), (2, 20), (1, 30)],
        "no start": [(2, 10), (3, 20)],
    }
    events = [(name, *event) for name, trace in traces.items() for event in trace]
    steps_df = funnels.match_funnel_steps(
        frame("t string, step int, second bigint", *events), ["t"], 3
    )
    assert rows(steps_df) == [
        ("skipped", 1, None),
        ("went back", 1, None),
        ("whole", 1, None),
        ("whole", 2, 0),
        ("whole", 3, 15),
    ]


def test_ancestor_chain_stops_at_root_orphan_or_max_depth(frame):
    parents = {0: 0, 1: 0, 2: 1, 3: 2, 4: 3, 5: 99, 6: 7, 7: 6}
    nodes_df = frame(
        "dt int, id int, up int, lvl int", *((1, *pair, 1) for pair in parents.items())
    )
    chains = dict(
        rows(
            hierarchy.with_ancestor_chain(nodes_df, "id", "up", "lvl", depth=3),
            "id",
            "chain.id",
        )
    )
    assert [chains[n] for n in (1, 3, 4, 5, 6)] == [
        [1],
        [3, 2, 1],
        [4, 3, 2],
        [5],
        [6, 7, 6],
    ]


class TestSpatial:
    POLYGONS = "area string, ring array<struct<lat double, lng double>>"

    def test_joins_concave_polygons_at_different_scales(self, frame):
        concave_ring = [(0, 0), (0, 3), (3, 3), (3, 2), (1, 2), (1, 1), (3, 1), (3, 0)]
        scales = {"street": 0.001, "country": 10.0}
        polygons_df = frame(
            self.POLYGONS,
            *(
                (name, [(y * s, x * s) for y, x in concave_ring])
                for name, s in scales.items()
            ),
        )
        points_df = frame(
            "id int, lat double, lng double",
            (1, 0.002, 0.0005),
            (2, 0.002, 0.0015),
            (3, 20.0, 15.0),
            (4, 20.0, 25.0),
            (5, None, 1.0),
            (6, float("nan"), float("nan")),
        )
        matched_df = spatial.join_points_to_polygons(points_df, polygons_df, "ring")
        expected = [(1, "country"), (1, "street"), (2, "country"), (4, "country")]
        assert rows(matched_df, "id", "area") == expected

    def test_no_polygons(self, frame):
        point_df = frame("lat double, lng double", (1.0, 1.0))
        assert (
            rows(
                spatial.join_points_to_polygons(point_df, frame(self.POLYGONS), "ring")
            )
            == []
        )


class TestQuality:
    @pytest.mark.parametrize(
        ("last_week", "today", "verdict"),
        [
            (100, 90, "warn"),
            (110, 100, "ok"),
            (145, 100, "warn"),
            (146, 100, "stop"),
            (0, 5, "stop"),
        ],
    )
    def test_volume_thresholds(self, frame, last_week, today, verdict):
        df = frame("dt date", *[(jan(1),)] * last_week, *[(jan(8),)] * today)
        verdicts_df = quality.volume_verdicts(
            {"t": df}, DayRange.ending(jan(8)), 0.10, 0.45
        )
        assert rows(verdicts_df, "verdict") == [(verdict,)]

    def test_key_statistics_are_zero_for_empty_table(self, frame):
        assert rows(quality.compute_key_statistics(frame("k int"), ["k"])) == [
            (0, 0, 0, 0, 0)
        ]


class TestAlerts:
    def test_classifies_drops_by_threshold(self, frame):
        cases = {
            (19, 100): "large_drop",
            (20, 100): None,
            (58, 99): "small_drop",
            (59, 99): None,
        }
        buckets_df = frame("n bigint, baseline bigint", *cases)
        classified_df = buckets_df.select(
            struct("*"), alerts.DropThresholds().classify("n")
        )
        assert dict(classified_df.collect()) == cases

    def test_fourth_consecutive_breach_escalates(self, frame):
        this_week = [4, 16, 0, 0, 1, 5, 16, 1]
        counts = [("m", 600 * n, 10) for n in range(8)]
        counts += [
            ("m", WEEK + 600 * n, count) for n, count in enumerate(this_week) if count
        ]
        counts_df = frame(
            "metric string, bucket_start bigint, observed bigint", *counts
        )
        breaches_df = alerts.detect_band_breaches(
            counts_df, "metric", 600, alerts.AlertBand()
        )
        assert [row[4:] for row in rows(breaches_df)] == [
            ("low", 1, 1),
            ("high", 2, 1),
            ("low", 3, 1),
            ("low", 4, 2),
            ("low", 5, 2),
            ("high", 1, 1),
        ]
        high_breaches_df = alerts.detect_band_breaches(
            counts_df, "metric", 600, alerts.AlertBand(low=None)
        )
        assert rows(high_breaches_df, "direction", "run_length") == [
            ("high", 1),
            ("high", 1),
        ]


class TestNotIn:
    LISTS = {
        "empty": [],
        "plain": [1, 1, 3],
        "with a null": [1, None],
        "only a null": [None],
    }
    KEPT = {
        "empty": [None, 1, 2, 2],
        "plain": [2, 2],
        "with a null": [],
        "only a null": [],
    }

    @pytest.mark.parametrize("case", LISTS)
    def test_matches_sql_not_in_semantics(self, spark, frame, case):
        values_df = frame("v int", *zip([None, 1, 2, 2]))
        exclusions_df = frame("v int", *zip(self.LISTS[case]))
        sql_df = spark.sql(
            "SELECT v FROM {a} WHERE v NOT IN (TABLE {b})", a=values_df, b=exclusions_df
        )
        assert (
            rows(joins.filter_not_in(values_df, exclusions_df, "v"))
            == rows(sql_df)
            == list(zip(self.KEPT[case]))
        )

    def test_applies_exclusions_per_group(self, frame):
        values_df = frame(
            "g string, v int", *((g, v) for g in self.LISTS for v in (None, 1, 2, 2))
        )
        exclusions_df = frame(
            "g string, v int",
            *((g, v) for g, values in self.LISTS.items() for v in values),
        )
        expected = [
            (case, value) for case, values in self.KEPT.items() for value in values
        ]
        assert (
            rows(joins.filter_not_in(values_df, exclusions_df, "v", per=["g"]))
            == expected
        )
