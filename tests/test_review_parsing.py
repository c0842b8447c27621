"""Ids keep the digits they are written with. All payloads are made up."""

import pytest

from rillet.functions.reviews import with_permissive_review, with_strict_review

REST = '"unixReviewTime":1770000000,"overall":4.0'
CASES = {
    "digits": ('{"reviewerID":1.50,"asin":1e2,' + REST + "}", "1.50", "1e2"),
    "nested key before": ('{"x":{"asin":2.50,"reviewerID":[1.0]},"reviewerID":"1","asin":2.5,' + REST + "}", "1", "2.5"),
    "nested key after": ('{"reviewerID":"1","asin":2.5,' + REST + ',"x":[{"reviewerID":1.0,"asin":2.500}]}', "1", "2.5"),
    "quoted number": ('{"reviewerID":"1.50","asin":"007",' + REST + "}", "1.50", "007"),
    "key inside a string": (r'{"s":"\"asin\":7.0, {[\\","reviewerID":"u","asin":7.00,' + REST + "}", "u", "7.00"),
    "escaped key": (r'{"reviewer\u0049D":3.0,"asin":"p",' + REST + "}", "3.0", "p"),
    "long text": ('{"s":"' + r"\"asin\":1.0 " * 20_000 + '","reviewerID":-0,"asin":12345678901234567890123,' + REST + "}",
                  "-0", "12345678901234567890123"),
}
BROKEN = ["{%s} {}", "{%s}],[{}", "[{%s}]", "{%s},{%s}", "{%s", "{%s}}"]


@pytest.mark.parametrize("parse", [with_permissive_review, with_strict_review])
def test_ids_as_written(spark, parse):
    rows = spark.createDataFrame([(name, case[0]) for name, case in CASES.items()], "name string, text string")
    got = {r["name"]: (r["reviewer_id"], r["asin"]) for r in parse(rows).collect()}
    assert got == {name: case[1:] for name, case in CASES.items()}


@pytest.mark.parametrize("parse", [with_permissive_review, with_strict_review])
def test_text_around_an_object(spark, parse):
    body = '"reviewerID":"u","asin":"p",' + REST
    rows = spark.createDataFrame([(text.replace("%s", body),) for text in BROKEN], "text string")
    assert [r["reviewer_id"] for r in parse(rows).collect()] == [None] * len(BROKEN)
