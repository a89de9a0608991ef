import random
from collections import Counter

import pytest

from stillwell.operators.spelling import generate_candidate_pairs, find_closest_names
from stillwell.plans.audit import unknown_station_suggestions
from stillwell.plans.parsing import parse_line_readings, parse_line_stations
from tests.build import make_df, values


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def find_closest_name(name, known_names):
    distance, suggestion = min(
        (edit_distance(name, candidate), candidate) for candidate in known_names
    )
    return (suggestion, distance) if distance <= 2 else (None, None)


@pytest.mark.parametrize("short", [96, 9])
def test_matches_every_name_within_edit_distance_two(spark, short):
    rng = random.Random(7)
    alphabet = "ABÖ 😀"
    known = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(15), *range(8, 15), 97, 130]
    }

    def add_typos(name):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    unknown = {add_typos(name) for name in sorted(known) for _ in range(15)} - known

    def make_names_df(names):
        return make_df(spark, "name STRING", [{"name": name} for name in names])

    expected = [(name, *find_closest_name(name, known)) for name in sorted(unknown)]
    assert values(
        find_closest_names(make_names_df(unknown), make_names_df(known), short)
    ) == [row for row in expected if row[2]]


def test_long_names_with_common_prefix_avoid_all_pairs_comparison(spark):
    rng = random.Random(8)
    known = [
        "THE ONE LONG PREFIX " + "".join(rng.choices("ABCDEFGHIJKL", k=8))
        for _ in range(150)
    ]
    unknown = [
        name[:pos] + "?" + name[pos:-1] for name in known for pos in [rng.randrange(28)]
    ]
    name_dfs = [
        make_df(spark, "name STRING", [{"name": name} for name in names])
        for names in (unknown, known)
    ]
    assert generate_candidate_pairs(*name_dfs, short=16, crowd=4).count() < 3 * len(
        unknown
    )
    expected = [(name, *find_closest_name(name, known)) for name in sorted(unknown)]
    assert values(find_closest_names(*name_dfs, short=16, crowd=4)) == expected


def test_suggestions_match_brute_force_on_sample_feed(spark, medium_tables):
    known = set(values(parse_line_stations(spark, medium_tables), "station_key"))
    reading_counts = Counter(
        values(parse_line_readings(spark, medium_tables), "station_key")
    )
    expected = sorted(
        (key, count, *find_closest_name(key, known))
        for key, count in reading_counts.items()
        if key and key not in known
    )
    assert values(unknown_station_suggestions(spark, medium_tables)) == expected
