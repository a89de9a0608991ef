"""Tests for JSON batch parsing and point message serialization. The malformed payloads are synthetic."""

import json
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stillwell.functions.json_text import split_json_array_verbatim
from stillwell.operators.batches import parse_elements, split_batches
from stillwell.operators.messages import JSON_FIELD_TYPES, decode_points, encode_points
from stillwell.plans.parsing import decode_point_messages, publish_point_messages
from stillwell.schemas import MESSAGE_SCHEMA, POINT_SCHEMA, POINT_COLUMNS
from stillwell.sources.tables import read_table
from tests.build import (
    FRAME_PREFIX,
    clock,
    make_df,
    values_in_order,
    make_message,
    make_point,
    values,
    write_tables,
)
from tests.compare import assert_same_rows

A = '{"timestamp":"2024-03-10T02:30:00+01:00","value":1.5}'
B = '{"value":"2.5","timestamp":"2024-03-10T02:45-03:30"}'


def split_payloads(spark, payloads):
    return split_batches(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            [make_message(payload, key=FRAME_PREFIX + "id") for payload in payloads],
        )
    )


def test_splits_batches_into_elements(spark):
    nested = '{"a":{"b":[1,2]}}'
    expected = {
        f"{FRAME_PREFIX}[ {A},\n\t{B} ]": [A, B],
        f"[{A},{{bad}},{B}]": [A, "{bad}", B],
        f'[{A},{{"timest': [A],
        A: [A],
        "[]": [],
        "": [],
        "<html>502 Bad Gateway</html>": [],
        f"[{nested},null,7,true,[1]]": [nested, None, "7", "true", "[1]"],
        '["7","a b",' + json.dumps(A) + "]": ['"7"', '"ab"', json.dumps(A)],
        f"[{nested}]trailing": ['{"b":[1,2]}'],
        f"[1],[{A}]": [A],
        "[1,{'a':1}]": ["{'a':1}"],
        '[1,{"a":NaN}]': ['{"a":NaN}'],
        '[1,{"a":1,"a":2}]': ["1", '{"a":1,"a":2}'],
    }
    assert values_in_order(
        split_payloads(spark, expected), "seq", "pos", "element"
    ) == [
        (seq, pos, element)
        for seq, elements in enumerate(expected.values())
        for pos, element in enumerate(elements)
    ]


def test_batch_with_invalid_frame_yields_one_error_row(spark):
    messages = [
        make_message(f"[{A},{A}]", key=None),
        make_message(A, key=FRAME_PREFIX),
        make_message(None, key=FRAME_PREFIX + "id"),
    ]
    parsed_df = parse_elements(split_batches(make_df(spark, MESSAGE_SCHEMA, messages)))
    assert (
        values_in_order(parsed_df, "pos", "station_id", "record_time", "fault")
        == [(0, None, None, "bad_frame")] * 3
    )


def test_parses_elements_and_flags_invalid_ones(spark):
    def make_element(timestamp, value=1):
        return json.dumps({"timestamp": timestamp, "value": value})

    record_time = clock(26.5)
    expected = {
        A: (record_time, 60, 1.5, None),
        B: (clock(26.75), -210, 2.5, None),
        make_element("2024-03-10T02:30:00.123456789Z", -1e-7): (
            record_time.replace(microsecond=123456),
            0,
            -1e-7,
            None,
        ),
        make_element("2024-03-10T02:30:00"): (None, None, 1, "bad_time"),
        make_element("2024-02-30T02:30:00+01:00"): (None, None, 1, "bad_time"),
        make_element("2024-03-10T24:00:00+01:00"): (None, None, 1, "bad_time"),
        make_element("2024-03-10T02:30:00+25:00"): (None, None, 1, "bad_time"),
        make_element(1710037800): (None, None, 1, "bad_time"),
        make_element("2024-03-10T02:30Z", "1,5"): (
            record_time,
            0,
            None,
            "bad_measurement",
        ),
        make_element("2024-03-10T02:30Z", True): (
            record_time,
            0,
            None,
            "bad_measurement",
        ),
        make_element("2024-03-10T02:30Z", [1]): (
            record_time,
            0,
            None,
            "bad_measurement",
        ),
        make_element(None): (None, None, None, "bad_json"),
        json.dumps(A): (None, None, None, "bad_json"),
        f"[{A}]": (None, None, None, "bad_json"),
        A.replace("1.5", "01.5"): (None, None, None, "bad_json"),
        A.replace('"value":', '"value"'): (None, None, None, "bad_json"),
    }
    parsed_df = parse_elements(
        split_payloads(spark, [f"[{text}]" for text in expected])
    )
    assert values_in_order(
        parsed_df, "record_time", "offset_minutes", "measurement", "fault"
    ) == list(expected.values())


def test_handles_huge_numbers_and_deep_nesting(spark):
    deeply_nested = '{"a":' * 1100 + "[]" + "}" * 1100
    huge_number = "7" * 1100
    with_unused_field = [
        A.replace("{", f'{{"unused":{value},', 1)
        for value in (deeply_nested, huge_number, '{"a":[1]}')
    ]
    overflowing = A.replace("1.5", "-1e999")
    quoted_infinity = A.replace("1.5", json.dumps('"Infinity"'))
    payloads = [
        f"[{','.join(with_unused_field)}]",
        f"[{overflowing}]",
        f"[{overflowing},",
        f"[{quoted_infinity}",
    ]
    parsed_df = parse_elements(split_payloads(spark, payloads))
    assert values_in_order(parsed_df, "element")[:5] == [
        *with_unused_field,
        overflowing,
        overflowing,
    ]
    assert values_in_order(parsed_df, "measurement") == [
        1.5,
        1.5,
        1.5,
        -math.inf,
        -math.inf,
        None,
    ]
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [
            make_message(f'{{"unused":{value},"lon":7}}')
            for value in (deeply_nested, huge_number)
        ],
    )
    assert values(decode_points(messages_df), "lon") == [7, 7]


def test_verbatim_array_split_matches_stdlib_parser(spark):
    rng = random.Random(3)
    scalars = ["1", "-0.5e3", "01", "v", "k", '"a"', r'"\",]"', '"', "null"]
    fragments = [*"[]{},:", *scalars, '"a":', "[1,[]]", '{"a":{},"b":2}']
    texts = [
        "[" + "".join(rng.choices(fragments, k=rng.randint(0, 4))) + "]"
        for _ in range(4000)
    ]
    texts += ['{"a":1}', "1", "[1][2]", '[1,"x",{"a":[2,3]},true]']

    def parse_with_stdlib(text):
        try:
            return json.loads(text) if text.startswith("[") else None
        except ValueError:
            return None

    messages_df = make_df(spark, MESSAGE_SCHEMA, [make_message(text) for text in texts])
    actual = values_in_order(
        messages_df.withColumn(
            "members", split_json_array_verbatim(F.col("msg_value"))
        ),
        "members",
    )
    assert [
        elements and list(map(json.loads, elements)) for elements in actual
    ] == list(map(parse_with_stdlib, texts))


def test_decode_validates_each_field_independently(spark):
    required_fields = '"name":"Gr\\u00fcn \\"Au\\"","record_time":"2024-03-10T02:30:00.5","measurement":1e1'
    record_time = clock(26.5, seconds=0.5)
    expected = {
        f' {{{required_fields},"lon":7,"other":{{"lon":1}}}}\n': (
            'Grün "Au"',
            record_time,
            10,
            7,
            None,
            None,
        ),
        f'{{{required_fields},"lon":-1e999}}': (
            'Grün "Au"',
            record_time,
            10,
            -math.inf,
            None,
            None,
        ),
        f'{{{required_fields},"lon":"7","river":7}}': (
            'Grün "Au"',
            record_time,
            10,
            None,
            None,
            None,
        ),
        f'{{{required_fields},"lon":[7],"\\u0072iver":""}}': (
            'Grün "Au"',
            record_time,
            10,
            None,
            "",
            None,
        ),
        '{"name":1,"record_time":"2024-03-10","measurement":"NaN","Lon":1}': (None,) * 5
        + ("incomplete",),
        f"{{{required_fields}}}x": (None,) * 5 + ("bad_json",),
        f"{{{required_fields}}},{{}}": (None,) * 5 + ("bad_json",),
        f"[{{{required_fields}}}]": (None,) * 5 + ("bad_json",),
        f"{{{required_fields}": (None,) * 5 + ("bad_json",),
        "null": (None,) * 5 + ("bad_json",),
        "": (None,) * 5 + ("bad_json",),
        None: (None,) * 5 + ("no_value",),
    }
    decoded_df = decode_points(
        make_df(spark, MESSAGE_SCHEMA, [make_message(value) for value in expected])
    )
    assert values_in_order(
        decoded_df, "name", "record_time", "measurement", "lon", "river", "fault"
    ) == list(expected.values())


def test_undecodable_messages_are_quarantined_with_raw_value(spark, tmp_path):
    valid_payload = '{"name":"A","record_time":"2024-03-10T02:30:00","measurement":1}'
    data_dir = write_tables(
        tmp_path, point_messages=[make_message(valid_payload), make_message("{cut")]
    )
    decode_point_messages(spark, data_dir, f"{tmp_path}/out")
    assert values(spark.read.parquet(f"{tmp_path}/out/points"), "name") == ["A"]
    assert values(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "msg_value", "fault"
    ) == [("{cut", "bad_json")]


def decode_messages(messages_df):
    return decode_points(messages_df.drop("feed"), allow_non_finite=True).select(
        *POINT_COLUMNS
    )


def test_edge_case_points_round_trip(spark):
    rows = [
        make_point(
            'Q"\\\n\x00😀',
            26.5,
            math.nan,
            mnw=0.1,
            level1=-math.inf,
            lon=1 / 3,
            river="",
        ),
        make_point("B", 0, 5e-324, record_time=datetime(1, 1, 1, 0, 0, 0, 10)),
        make_point(None, None, None, at=1),
    ]
    points_df = make_df(spark, POINT_SCHEMA, rows)
    messages_df = encode_points(points_df)
    assert_same_rows(decode_messages(messages_df), points_df)
    assert json.loads(values_in_order(messages_df, "msg_value")[2]) == {
        "feed": "delimited"
    }


def test_published_messages_are_complete_bucketed_and_in_log_order(
    spark, small_tables, tmp_path
):
    messages_df = publish_point_messages(spark, small_tables, f"{tmp_path}/out")
    points_df = read_table(spark, small_tables, "point_log").distinct()
    assert decode_messages(messages_df).exceptAll(points_df).isEmpty()
    assert messages_df.count() == points_df.count()
    assert all(
        set(json.loads(value)) <= set(JSON_FIELD_TYPES)
        for value in values(messages_df, "msg_value")
    )

    bucket_by_key = {}
    for bucket in Path(tmp_path, "out").glob("feed=*/key_bucket=*"):
        rows = [
            row
            for file in sorted(bucket.glob("*.parquet"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        offsets = [(row["seq"], row["pos"]) for row in rows]
        assert offsets == sorted(offsets)
        assert all(
            bucket_by_key.setdefault((bucket.parent, row["msg_key"]), bucket) == bucket
            for row in rows
        )
    assert len(set(bucket_by_key.values())) > 2
