"""Tests for decoding JSON from response bodies. All malformed bodies are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import to_dicts, create_df
from tillhouse.operators.decode import decode_bodies

FAILED = ("failed", False, None, None, None)
CASES = {
    '[{"id":1}]': ("plain", False, "array", 1, '[{"id":1}]'),
    "\r\n [1, [2, 3]]\t": ("plain", False, "array", 2, "[1, [2, 3]]"),
    "{}": ("plain", False, "object", None, "{}"),
    "null": ("plain", False, "scalar", None, None),
    '"[1]"': ("plain", False, "scalar", None, None),
    "Title: [x]\nMarkdown Content:\n[1]\n": ("salvaged", False, "array", 1, "[1]"),
    'note {"a":[1]}': ("salvaged", False, "object", None, '{"a":[1]}'),
    "\ufeff[1]\f": ("salvaged", False, "array", 1, "[1]"),
    '{"data":{"content":"[1]"}}': ("plain", True, "array", 1, "[1]"),
    'x {"data":{"content":" {} "}}': ("salvaged", True, "object", None, "{}"),
    '{"data":{"content":"42"}}': ("plain", True, "scalar", None, None),
    '{"data":{"content":"null"}}': ("plain", True, "scalar", None, None),
    '{"data":1,"data":{"content":"x","content":"[]"}}': (
        "plain",
        True,
        "array",
        0,
        "[]",
    ),
    "Title: [x] [1]": FAILED,
    "[x]markdown content:\n[1]": FAILED,
    "[x]Markdown Content:\r\n[1]": FAILED,
    "[1] tail": FAILED,
    "[1]] tail": FAILED,
    "[1]} tail": FAILED,
    '[1],"a":2': FAILED,
    "[1],[2]": FAILED,
    "[1,]": FAILED,
    "[NaN]": FAILED,
    "[{'id':1}]": FAILED,
    '["a\tb"]': FAILED,
    "no json here": FAILED,
    "": FAILED,
    None: FAILED,
}
PRESERVED_ENVELOPES = [
    '{"data":{"content":"oops"}}',
    '{"data":{"content":"[1] tail"}}',
    '{"data":{"content":[1]}}',
    '{"data":[{"content":"[1]"}]}',
    '{"Data":{"content":"[1]"}}',
]


def decode(spark, bodies) -> dict:
    rows = to_dicts(decode_bodies(create_df(spark, "body STRING", zip(bodies))))
    return {row.pop("body"): tuple(row.values()) for row in rows}


def test_detects_decode_route_and_json_type(spark):
    assert decode(spark, CASES) == CASES


def test_preserves_envelope_without_json_string_content(spark):
    expected = {
        body: ("plain", False, "object", None, body) for body in PRESERVED_ENVELOPES
    }
    assert decode(spark, PRESERVED_ENVELOPES) == expected


def test_unwraps_only_outermost_envelope(spark):
    inner = json.dumps({"data": {"content": "[1]"}})
    outer = json.dumps({"data": {"content": inner}})
    assert decode(spark, [outer]) == {outer: ("plain", True, "object", None, inner)}


def test_decodes_large_body_without_truncation(spark):
    payload = json.dumps([{"description": "é" * 30_000}] * 50)
    body = f"cached: {payload}"
    assert decode(spark, [body]) == {body: ("salvaged", False, "array", 50, payload)}


def test_unwraps_envelope_over_25_million_characters(spark):
    payload_sql = """concat('[', repeat('1234567890123456789012345,', 1000000), '1]')"""
    bodies_df = spark.sql(
        f"""SELECT concat('{{"data":{{"content":"', {payload_sql}, '"}}}}') AS body"""
    )
    actual = (
        decode_bodies(bodies_df).select("route", "unwrapped", "element_count").first()
    )
    assert actual == ("plain", True, 1_000_001)


FRAGMENTS = [*'[]{},: \n"', '"a"', "1", "[1]", '{"a":1}', "null", "x"]
FRAGMENTS += ["Markdown Content:\n", '{"data":{"content":"', '"}}', "\u2003"]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_random_bodies_match_python_reference_decoder(spark, rng):
    bodies = {"".join(rng.choices(FRAGMENTS, k=rng.randint(1, 6))) for _ in range(1500)}
    for body, (route, unwrapped, _, _, payload) in decode(spark, bodies).items():
        *expected, value = brute_force.decode(body)
        assert [route, unwrapped] == expected, body
        expected_payload = value if isinstance(value, list | dict) else None
        assert (payload and json.loads(payload)) == expected_payload, body
