"""Fields found in landed bodies (made up here, some of them deliberately broken)."""

from datetime import datetime

from feeds import feed, row
from touchline.operators.fields import payload_fields


def test_every_value_counts_once_per_response(spark):
    first, second = "2024-08-01T10:00:00", "2024-08-02T10:00:00"
    rows = [
        row(1, "matches", '{"a": [1, null, 2.5, {"B": true}], "b": {"c": "x"}}', second),
        row(1, "matches", '{"a": [1, null, 2.5, {"B": true}], "b": {"c": "x"}}', second),
        row(2, "matches", '{"a": [], "b": null}', first),
        row(3, "scorers", '{"b": {}}', first),
        row(4, "matches", '{"z": 1}', first, status=429),
        row(5, "matches", '{"z": 1} and more', first),
        row(6, "matches", '[{"z": 1}]', first),
        row(7, "matches", '{"z": NaN}', first),
        row(8, "matches", "", first),
        row(9, "matches", '{"z":' * 100_000, first),
        row(10, "standings", '{"": {"n": ' + "9" * 5000 + "}}", first),
    ]
    one, two = datetime.fromisoformat(first), datetime.fromisoformat(second)
    assert {tuple(r) for r in payload_fields(feed(spark, rows)).collect()} == {
        ("matches", "a", "array", 2, 2, one, two),
        ("matches", "a[]", "number", 2, 1, two, two),
        ("matches", "a[]", "null", 1, 1, two, two),
        ("matches", "a[]", "object", 1, 1, two, two),
        ("matches", "a[].B", "boolean", 1, 1, two, two),
        ("matches", "b", "object", 1, 1, two, two),
        ("matches", "b", "null", 1, 1, one, one),
        ("matches", "b.c", "string", 1, 1, two, two),
        ("scorers", "b", "object", 1, 1, one, one),
        ("standings", "", "object", 1, 1, one, one),
        ("standings", ".n", "number", 1, 1, one, one),
    }
