import random
from collections import defaultdict
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stillwell.operators import dedup
from stillwell.operators.dedup import (
    dedup_first,
    dedup_points,
    dedup_within_horizon,
    dedup_per_horizon,
)
from stillwell.schemas import DEDUP_KEY, LOG_ORDER, POINT_SCHEMA
from tests.build import (
    make_df,
    values_in_order,
    utc_timestamp,
    with_seq,
    make_point,
    values,
)


def reference_dedup_offsets(rows, horizon=timedelta(hours=48)):
    """Return the offsets retained by a sequential reference implementation of horizon deduplication."""
    retained_offsets = []
    times_by_key = defaultdict(list)
    for row in rows:
        retained_times = times_by_key[row["feed"], row["name"], row["record_time"]]
        if all(abs(row["ingest_ts"] - time) * 2 > horizon for time in retained_times):
            retained_times.append(row["ingest_ts"])
            retained_offsets.append(row["seq"])
    return retained_offsets


def make_duplicates(ingest_hours, name="A"):
    return [make_point(name, 0, at=hour) for hour in ingest_hours]


@pytest.mark.parametrize(
    ("arrivals", "kept"),
    [
        ([0, 24], [0]),
        ([0, 24 + 1e-6], [0, 24 + 1e-6]),
        ([0, 20, 25], [0, 25]),
        ([30, 10], [30]),
        ([30, 5], [30, 5]),
        ([0, 49, 23.9, 25.1, 24.5], [0, 49, 24.5]),
    ],
)
def test_removes_duplicates_within_horizon(spark, arrivals, kept):
    result_df = dedup_within_horizon(
        make_df(spark, POINT_SCHEMA, make_duplicates(arrivals))
    )
    assert values_in_order(result_df, "ingest_ts") == [
        utc_timestamp(hour) for hour in kept
    ]


@pytest.mark.parametrize("rule", [dedup_first, dedup_within_horizon])
def test_dedup_matches_on_full_non_null_key_and_is_idempotent(spark, rule):
    rows = with_seq(
        [
            make_point("Au", 0, None),
            make_point("Au", 0, 2.0, at=1),
            make_point("au", 0),
            make_point("Au", 0, feed="json"),
            make_point(None, 0),
            make_point("Au", None, at=0),
        ]
    )
    deduped_df = rule(make_df(spark, POINT_SCHEMA, rows + rows))
    assert values(deduped_df, "seq") == [0, 2, 3, 4, 4, 5, 5]
    assert values(rule(deduped_df)) == values(deduped_df)


def test_dedup_first_orders_by_timestamp_then_offset(spark):
    assert values(
        dedup_first(make_df(spark, POINT_SCHEMA, make_duplicates([500, 3, 3]))), "seq"
    ) == [1]


@settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    database=None,
    derandomize=True,
)
@given(
    st.lists(
        st.tuples(st.sampled_from("AB"), st.integers(0, 20)), min_size=1, max_size=40
    ),
    st.integers(1, 5),
)
def test_random_logs_match_sequential_reference(spark, arrivals, num_partitions):
    rows = with_seq([make_point(name, 0, at=6 * slot) for name, slot in arrivals])
    result_df = dedup_within_horizon(
        make_df(spark, POINT_SCHEMA, rows).repartition(num_partitions)
    )
    assert values(result_df, "seq") == reference_dedup_offsets(rows)


def make_hot_key_rows(size):
    rng = random.Random(size)
    sorted_hours = sorted(rng.uniform(0, 240) for _ in range(size))
    arrival_patterns = {
        "steady": sorted_hours,
        "backwards": sorted_hours[::-1],
        "late": [
            hour - 36 * rng.random() * (rng.random() < 0.1) for hour in sorted_hours
        ],
        "shuffled": [6 * rng.randrange(40) for _ in range(size)],
        "bursts": sorted(
            30 * rng.randrange(6) + rng.expovariate(0.1) for _ in range(size)
        ),
        "few": [0, 20, 25],
    }
    return with_seq(
        [
            row
            for name, hours in arrival_patterns.items()
            for row in make_duplicates(hours, name)
        ]
    )


def assert_dedup_rounds_match_reference(spark, rows, horizons):
    redelivered_df = make_df(spark, POINT_SCHEMA, rows + rows[::7])
    result_df = dedup_per_horizon(
        redelivered_df, DEDUP_KEY, "ingest_ts", LOG_ORDER, horizons, gather_limit=8
    )
    expected = [
        (horizon // timedelta(microseconds=1), seq)
        for horizon in horizons
        for seq in reference_dedup_offsets(rows, horizon)
    ]
    assert values(result_df, "span_micros", "seq") == expected


def test_hot_keys_are_deduplicated_exactly(spark):
    assert_dedup_rounds_match_reference(
        spark, make_hot_key_rows(3000), [timedelta(hours=12), timedelta(hours=48)]
    )


def test_mixed_small_large_and_hot_keys_match_reference(spark):
    rng = random.Random(7)
    limit = 2 * dedup.WINDOW_LIMIT
    group_sizes = [1, dedup.WINDOW_LIMIT, dedup.WINDOW_LIMIT + 1, limit, limit + 1]
    rows = with_seq(
        [
            make_point(str(size), 0, at=6 * rng.randrange(40))
            for size in group_sizes
            for _ in range(size)
        ]
    )
    log_df = make_df(spark, POINT_SCHEMA, rows).repartition(3)
    result_df = dedup_per_horizon(
        log_df,
        DEDUP_KEY,
        "ingest_ts",
        LOG_ORDER,
        [dedup.DEDUP_HORIZON],
        gather_limit=limit,
    )
    assert values(result_df, "seq") == reference_dedup_offsets(rows)


def test_dedup_rounds_are_exact_with_small_slot_limits(spark, monkeypatch):
    monkeypatch.setattr(dedup, "SLOTS", 2)
    monkeypatch.setattr(dedup, "ROWS_PER_SLOT", 2)
    assert_dedup_rounds_match_reference(
        spark, make_hot_key_rows(60), [timedelta(hours=48)]
    )


def test_incremental_dedup_matches_single_pass(spark):
    rows = with_seq(
        make_duplicates([0, 20, 60, 25, 30, 90, 100]) + make_duplicates([5], "B")
    )
    first_batch_df = dedup_points(make_df(spark, POINT_SCHEMA, rows[:3]), LOG_ORDER)
    second_batch_df = dedup_points(
        make_df(spark, POINT_SCHEMA, rows[3:]), LOG_ORDER, published=first_batch_df
    )
    assert values(first_batch_df, "seq") + values(
        second_batch_df, "seq"
    ) == reference_dedup_offsets(rows)


@pytest.mark.parametrize("gather_limit", [8, dedup.COLLECT_LIMIT])
def test_dedup_with_initial_state_and_per_row_expiry(spark, monkeypatch, gather_limit):
    monkeypatch.setattr(dedup, "ROWS_PER_SLOT", 8)
    rng = random.Random(5)
    hours = [3 * seq - rng.choice([0, 0, 9, 30, 45, 60]) for seq in range(80)]
    state_hours = [-30, -20]
    expected_offsets = []
    rows = with_seq(make_duplicates(hours))
    for seq, hour in enumerate(hours):
        expiry_cutoff = max(hours[: seq + 1]) - 48
        rows[seq]["start"] = int(utc_timestamp(expiry_cutoff).timestamp() * 1e6)
        if not any(
            abs(hour - state_hour) <= 24 and state_hour >= expiry_cutoff
            for state_hour in state_hours
        ):
            state_hours.append(hour)
            expected_offsets.append(seq)
    log_df = make_df(spark, f"{POINT_SCHEMA}, start BIGINT", rows)
    initial_state_df = make_df(spark, POINT_SCHEMA, make_duplicates([-30, -20]))
    result_df = dedup_per_horizon(
        log_df,
        DEDUP_KEY,
        "ingest_ts",
        LOG_ORDER,
        [dedup.DEDUP_HORIZON],
        initial_state_df,
        gather_limit,
        "start",
    )
    assert values(result_df, "seq") == expected_offsets


@pytest.mark.parametrize(
    "size", [2, dedup.WINDOW_LIMIT + 1, 2 * dedup.WINDOW_LIMIT + 1]
)
def test_duplicates_expired_on_arrival_are_each_emitted_once(spark, size):
    rows = [
        row | {"start": int(utc_timestamp(100).timestamp() * 1e6)}
        for row in with_seq(make_duplicates([0] * size))
    ]
    log_df = make_df(spark, f"{POINT_SCHEMA}, start BIGINT", rows)
    limit = 2 * dedup.WINDOW_LIMIT
    result_df = dedup_per_horizon(
        log_df,
        DEDUP_KEY,
        "ingest_ts",
        LOG_ORDER,
        [dedup.DEDUP_HORIZON],
        None,
        limit,
        "start",
    )
    assert values(result_df, "seq") == list(range(size))
