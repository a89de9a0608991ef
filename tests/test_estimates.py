"""Check that each approximate job stays within its documented error bound of the exact result."""

import math

import pytest

from stillwell.plans import estimates, estimates_sql
from tests.build import values, write_tables
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, spark, medium_tables, tmp_path_factory):
    return (
        medium_tables
        if request.param == "sample"
        else write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())
    )


def run_reference_sql(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_quantiles(result, groups, probabilities, rank_error):
    samples = {
        (first_key, second_key): sample for first_key, second_key, sample in groups
    }
    assert {row[:2] for row in result} == set(samples)
    for first_key, second_key, size, *quantiles in result:
        sample = samples[first_key, second_key]
        assert size == len(sample) and quantiles == sorted(quantiles)
        for probability, estimate in zip(probabilities, quantiles, strict=True):
            assert estimate in sample
            assert sum(value < estimate for value in sample) <= math.ceil(
                (probability + rank_error) * size
            )
            assert sum(value <= estimate for value in sample) >= math.floor(
                (probability - rank_error) * size
            )


def test_level_quantiles(spark, tables):
    result = values(estimates.approx_level_quantiles(spark, tables))
    assert_quantiles(
        result,
        run_reference_sql(estimates_sql.LEVELS_PER_SERIES, tables),
        (0.05, 0.5, 0.95, 0.99),
        0.01,
    )


def test_arrival_lag(spark, tables):
    result = values(estimates.approx_arrival_lag(spark, tables))
    assert_quantiles(
        result,
        run_reference_sql(estimates_sql.LAGS_PER_DAY, tables),
        (0.5, 0.9, 0.99),
        0.001,
    )


def test_distinct_readings(spark, tables):
    result = values(estimates.approx_distinct_readings(spark, tables))
    for actual, expected in zip(
        result,
        sorted(run_reference_sql(estimates_sql.DISTINCT_READINGS, tables)),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_heavy_senders(spark, tables):
    assert_same_rows(
        estimates.approx_heavy_senders(spark, tables),
        run_sql(estimates_sql.HEAVY_SENDERS, tables),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tables):
    result = values(estimates.approx_seen_before(spark, tables))
    expected_rows = sorted(
        run_reference_sql(estimates_sql.READINGS_SEEN_BEFORE, tables)
    )
    assert [row[:3] for row in result] == [row[:3] for row in expected_rows]
    flags_for_seen = [
        actual[3] for actual, expected in zip(result, expected_rows) if expected[3]
    ]
    flags_for_unseen = [
        actual[3] for actual, expected in zip(result, expected_rows) if not expected[3]
    ]
    assert flags_for_seen and all(flags_for_seen)
    assert sum(flags_for_unseen) <= max(0.01 * len(flags_for_unseen), 5)
