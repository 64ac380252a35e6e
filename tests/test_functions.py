"""Column helpers on small hand-built rows (nulls, odd spacing, Unicode)."""

from pyspark.sql import functions as F

from custodia.functions.columns import (
    blank_null,
    decision_class,
    first_nonblank,
    norm_list,
    parse_period,
    sensitivity_rank,
    strip,
)
from custodia.operators.enforce import mask_partial


def test_strip_matches_python(spark):
    values = ["  a b ", " x ", "\t\ny\r", "", None, "\x1cq\x1f"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip("s")).collect()]
    assert got == [None if v is None else v.strip() for v in values]


def test_blank_null_and_first_nonblank(spark):
    df = spark.createDataFrame([(" ", "a"), ("", None), (None, ""), ("b", "c")], "x string, y string")
    got = df.select(blank_null("x").alias("b"), first_nonblank(F.col("x"), F.col("y"), default="z").alias("f")).collect()
    assert [r["b"] for r in got] == [None, None, None, "b"]
    assert [r["f"] for r in got] == [" ", "z", "z", "b"]


def test_parse_period(spark):
    rows = [(" 7 Years",), ("18 months",), ("30 DAYS ",), ("1 year",), ("x",), (None,), ("2 weeks",)]
    df = spark.createDataFrame(rows, "p string")
    m, d = parse_period("p")
    got = [(r[0], r[1]) for r in df.select(m, d).collect()]
    assert got == [(84, 0), (18, 0), (0, 30), (12, 0), (None, None), (None, None), (None, None)]


def test_sensitivity_rank_and_decision_class(spark):
    df = spark.createDataFrame([(" High",), ("critical",), ("unknown",), (None,), ("Medium",)], "s string")
    assert [r[0] for r in df.select(sensitivity_rank("s")).collect()] == [2, 3, 0, 0, 1]
    labels = spark.createDataFrame([("APPROVED",), ("WARN",), ("BLOCK",), ("MAYBE",)], "l string")
    assert [r[0] for r in labels.select(decision_class("l")).collect()] == ["allow", "conditional", "deny", "unknown"]


def test_norm_list_dedups_in_order(spark):
    df = spark.createDataFrame([([" email", "EMAIL", "", None, "arr"],), (None,)], "c array<string>")
    got = [r[0] for r in df.select(norm_list("c")).collect()]
    assert got == [["EMAIL", "ARR"], None]


def _mask_py(value, first, last, ch, preserve, domain):
    """Brute-force model of the partial mask."""
    if value is None:
        return None
    local, tail = value, ""
    if domain and "@" in value:
        i = value.rfind("@")
        local, tail = value[:i], value[i:]
    def hide(part):
        return "".join(c if (preserve and not c.isalnum()) else ch for c in part)
    if len(local) <= first + last:
        return hide(local) + tail
    mid = local[first:len(local) - last]
    return local[:first] + hide(mid) + local[len(local) - last:] + tail


def test_mask_partial_matches_brute_force(spark):
    # made-up names and addresses for the test
    values = ["jane.doe@example.com", "a@b.c", "x@", "Zoë Ångström", "ab", "", None, "o'neil-smith@x.y@z.org", "李小龙"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for args in [(1, 0, "*", True, True), (1, 0, "*", True, False), (2, 1, "#", False, False), (0, 2, "$", True, True)]:
        got = [r[0] for r in df.select(mask_partial("v", *args)).collect()]
        assert got == [_mask_py(v, *args) for v in values], args
