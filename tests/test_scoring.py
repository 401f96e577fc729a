"""Tests for batch and streaming outlier scoring against hand-computed scores."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugewatch.operators.scoring import Rule, final_moments, final_state, score
from gaugewatch.plans.scores import jobs
from gaugewatch.sources.replay import Replay
from gaugewatch.streaming.backfill import Backfill
from gaugewatch.streaming.scoring import score_stream
from tests import brute_force
from tests.support import assert_same_rows

INF, NAN = math.inf, math.nan
SCHEMA = "key string, seq bigint, value double"
SCORING_ARGS = (["key"], ["seq"], "value")

ZERO_START_CASES = {
    "a spike": (
        [10, 12, 11, 13, 12, 50, 12],
        [0, INF, 0.833333, 0.981023, 0.572078, 8.344543, 0.276159],
    ),
    "the first value is ignored": ([999, 12, 11, 13], [0, INF, 0.833333, 0.981023]),
    "no distance over no deviation": ([0, 0, 0, 5], [0, NAN, NAN, INF]),
    "the threshold is inclusive": ([7, 2, 5], [0, INF, 4]),
    "just below it": ([7, 2, 4.99], [0, INF, 3.99]),
    "both sides count": ([7, 2, -3], [0, INF, 4]),
    "a constant series": ([0.1] * 5, [0, INF, 1, 0.707107, 0.57735]),
    "outliers join the history": (
        [0, 2, 1, 100, 100, 100],
        [0, INF, 0, 121.249742, 1.731815, 1.224641],
    ),
    "a single reading": ([42], [0]),
    "NaN spoils the history": ([1, 2, NAN, 3, 100], [0, INF, NAN, NAN, NAN]),
    "infinity is flagged, then spoils it": (
        [1, 2, INF, 3, 100],
        [0, INF, INF, NAN, NAN],
    ),
    "a leading NaN is harmless": ([NAN, 2, 5], [0, INF, 4]),
    "NaN at no deviation": ([1, NAN, 5], [0, NAN, NAN]),
}
FIRST_VALUE_START_CASES = {
    "a spike": (
        [10, 12, 11, 13, 12, 50, 12],
        [0, INF, 0, 2.44949, 0.447214, 37.654298, 0.418378],
    ),
    "the first value counts": ([999, 12, 11, 13], [0, INF, 1.002026, 0.703884]),
    "a constant series": ([0.1] * 9, [0] + [NAN] * 8),
    "a huge offset": (
        [1e15 + value for value in (10, 12, 11, 13)],
        [0, INF, 0, 2.44949],
    ),
    "a leading NaN counts too": ([NAN, 2, 5], [0, NAN, NAN]),
}
PARAMETRIZE_RULES = pytest.mark.parametrize(
    ("rule", "cases"),
    [(Rule(), ZERO_START_CASES), (Rule(zero_start=False), FIRST_VALUE_START_CASES)],
)


def create_input_df(spark, cases):
    rows = [
        (key, seq, float(value))
        for key, (values, _) in cases.items()
        for seq, value in enumerate(values)
    ]
    return spark.createDataFrame(
        [*reversed(rows), (None, 0, 1.0), ("a spike", -1, None)], SCHEMA
    )


def build_expected_rows(cases):
    return [
        (key, seq, float(z), z >= 4)
        for key, (_, scores) in cases.items()
        for seq, z in enumerate(scores)
    ]


def assert_scores(scored_df, expected):
    assert_same_rows(
        scored_df.select("key", "n_prior", "score", "is_outlier"),
        expected,
        tolerance=1e-6,
    )


@PARAMETRIZE_RULES
@pytest.mark.parametrize("rows", [0, 1, 3])
def test_batch_scores_match_expected(spark, block_rows, rule, cases, rows):
    block_rows(rows)
    assert_scores(
        score(create_input_df(spark, cases), *SCORING_ARGS, rule),
        build_expected_rows(cases),
    )


@PARAMETRIZE_RULES
def test_streaming_scores_match_expected(spark, rule, cases):
    replay = Replay.of(create_input_df(spark, cases), ["seq"])
    scored_df = score_stream(replay.stream, *SCORING_ARGS, rule)
    assert_scores(
        Backfill(spark, "test").append(replay, scored_df), build_expected_rows(cases)
    )


@PARAMETRIZE_RULES
def test_outliers_only_stream_emits_all_outliers(spark, rule, cases):
    replay = Replay.of(create_input_df(spark, cases), ["seq"])
    outliers = score_stream(replay.stream, *SCORING_ARGS, rule, only_outliers=True)
    assert_scores(
        Backfill(spark, "test").append(replay, outliers),
        [row for row in build_expected_rows(cases) if row[-1]],
    )


@PARAMETRIZE_RULES
def test_scoring_resumes_from_previous_state(spark, rule, cases):
    df = create_input_df(spark, cases)
    first_run = score(df.where("seq < 2"), *SCORING_ARGS, rule)
    second_run = score(
        df.where("seq >= 2"),
        *SCORING_ARGS,
        rule,
        initial=final_state(first_run, ["key"])
    )
    assert_scores(first_run.unionByName(second_run), build_expected_rows(cases))


def test_final_moments_computes_state_without_scoring(spark):
    state = final_moments(
        create_input_df(spark, ZERO_START_CASES).where("key = 'a spike'"), *SCORING_ARGS
    )
    assert_same_rows(state, [("a spike", 7, 15.714286, 1493.428571)])


def test_threshold_and_min_history_are_configurable(spark):
    scored_df = score(
        create_input_df(spark, ZERO_START_CASES).where("key = 'a spike'"),
        *SCORING_ARGS,
        Rule(threshold=0.8, min_history=3)
    )
    assert_same_rows(scored_df.where("is_outlier").select("seq"), [(3,), (5,)])


def test_kept_and_dropped_alerts_sum_to_outlier_count(spark, awkward_dir):
    alert_counts = jobs.cold_start_impact(spark, awkward_dir).selectExpr(
        "channel", "kept_alerts + dropped_alerts AS count"
    )
    outlier_counts = (
        jobs.score_readings(spark, awkward_dir)
        .where("is_outlier")
        .groupBy("channel")
        .count()
    )
    assert_same_rows(alert_counts.where("count > 0"), outlier_counts)


def test_accepts_arbitrary_column_names_but_rejects_output_collisions(
    spark, block_rows
):
    block_rows(3)
    df = create_input_df(spark, ZERO_START_CASES).toDF(
        "state", "time.no", "Temp.in [F]"
    )
    scored_df = score(df, ["state"], ["`time.no`"], "`Temp.in [F]`")
    assert_scores(
        scored_df.withColumnRenamed("state", "key"),
        build_expected_rows(ZERO_START_CASES),
    )
    with pytest.raises(ValueError, match="Score"):
        score(df.toDF("key", "seq", "Score"), ["key"], ["seq"], "Score")


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.integers(-9, 9) | st.sampled_from([0.1, 1e9, NAN, -INF]), min_size=1
        ),
        min_size=8,
    )
)
def test_series_are_scored_independently(spark, series):
    cases = {
        str(key): (values, brute_force.detector_scores(values))
        for key, values in enumerate(series)
    }
    scored_df = score(create_input_df(spark, cases), *SCORING_ARGS).select(
        "key", "n_prior", "score"
    )
    assert_same_rows(scored_df, [row[:3] for row in build_expected_rows(cases)])
