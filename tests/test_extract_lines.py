"""Parsing extract lines: CSV quoting, NULL versus empty, type checks, delivery verdicts.

Every line below is made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starcube.functions.csvfields import csv_tokens, field_values
from starcube.sources import extract_lines as X
from starcube.streaming.staging import LINES_SCHEMA

HEADER = ",".join(f"c{i}" for i in range(25))
GOOD = ("Alpha,EUROPE,High,1000000,60,40,70,5000,40000,25,30,8,50,10,60,50,85,90,Tertiary,"
        "500000,500,50,100,10,10.00")


def _line(**overrides):
    fields = GOOD.split(",")
    for pos, value in overrides.items():
        fields[int(pos[1:])] = value
    return ",".join(fields)


def _lines(spark, deliveries):
    rows, line_id = [], 0
    for (name, received, extracted), lines in deliveries:
        for no, text in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, no, extracted, received, text))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _values(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    return df.select(field_values(csv_tokens(F.col("line")))).collect()[0][0]


def test_quotes_empties_and_escapes(spark):
    assert _values(spark, 'a,,"",b') == ["a", None, "", "b"]
    assert _values(spark, '"x ""y"", z",q') == ['x "y", z', "q"]
    assert _values(spark, ",,") == [None, None, None]
    assert _values(spark, '"45,7",1') == ["45,7", "1"]


def test_typed_values_follow_the_declared_types(spark):
    t0 = datetime(2023, 1, 1)
    lines = _lines(spark, [(("f.csv", t0, t0), [
        HEADER,
        _line(p4="1.005", p5=" 12 ", p0='"Name, with comma"'),
        _line(p4="37.504"),
    ])])
    rows = X.staged_records(lines).orderBy("line_no").collect()
    assert rows[0]["screening_rate"] == Decimal("1.01")
    assert rows[0]["median_age"] == 12
    assert rows[0]["country"] == "Name, with comma"
    assert rows[1]["screening_rate"] == Decimal("37.50")


def test_bad_values_reject_their_whole_delivery(spark):
    t0 = datetime(2023, 1, 1)
    bad_cases = {
        "comma decimal": _line(p4='"45,7"'),
        "integer with decimals": _line(p5="12.0"),
        "overflow after rounding": _line(p24="999.995"),
        "too large": _line(p24="1234.5"),
        "not a number": _line(p16="NaN"),
        "text too long": _line(p2="Very High (provisional)"),
        "too few fields": GOOD.rsplit(",", 1)[0],
        "too many fields": GOOD + ",1",
    }
    deliveries = [((f"bad{i}.csv", t0, t0), [HEADER, GOOD, line]) for i, line in enumerate(bad_cases.values())]
    deliveries.append((("good.csv", t0, t0), [HEADER, GOOD, "", GOOD]))
    lines = _lines(spark, deliveries)
    staged = X.staged_records(lines)
    assert {r["file_name"] for r in staged.select("file_name").distinct().collect()} == {"good.csv"}
    assert staged.count() == 2
    verdicts = {r["file_name"]: r for r in X.delivery_verdicts(lines).collect()}
    assert all(not verdicts[f"bad{i}.csv"]["clean"] for i in range(len(bad_cases)))
    assert all(verdicts[f"bad{i}.csv"]["first_bad_line"] == 3 for i in range(len(bad_cases)))
    assert verdicts["good.csv"]["records"] == 2


def test_domain_violations_and_field_counts(spark):
    t0 = datetime(2023, 1, 1)
    lines = _lines(spark, [(("f.csv", t0, t0), [HEADER, _line(p4='"45,7"', p16="NaN"), GOOD + ",x", GOOD])])
    found = {(r["column_name"], r["raw_value"]) for r in X.domain_violations(lines).collect()}
    assert found == {("screening_rate", "45,7"), ("survival_rate", "NaN")}
    counts = [(r["line_no"], r["field_count"]) for r in X.field_count_errors(lines).collect()]
    assert counts == [(3, 26)]


def test_redelivery_lateness_and_identity(spark):
    t0, t1, t2 = datetime(2023, 1, 1), datetime(2023, 1, 20), datetime(2023, 3, 1)
    lines = _lines(spark, [
        (("a.csv", t1, t0), [HEADER, GOOD]),
        (("a.csv", t2, t0), [HEADER, GOOD]),
        (("b.csv", t1, t0), [HEADER, GOOD]),
        (("b.csv", t2, t0), [HEADER, _line(p20="501")]),
    ])
    red = {r["file_name"]: r["identical"] for r in X.redelivered_files(lines).collect()}
    assert red == {"a.csv": True, "b.csv": False}
    late = {(r["file_name"], r["late_days"]) for r in X.late_file_report(lines).collect()}
    assert late == {("a.csv", 59), ("b.csv", 59)}
    card = {(r["file_name"], r["received_at"]): (r["late"], r["redelivery"])
            for r in X.file_quality_scorecard(lines).collect()}
    assert card[("a.csv", t1)] == (False, False) and card[("a.csv", t2)] == (True, True)


def test_header_mismatch(spark):
    t0 = datetime(2023, 1, 1)
    expected = X.EXPECTED_HEADER
    lines = _lines(spark, [(("ok.csv", t0, t0), ["  " + expected.upper() + " ", GOOD]),
                           (("es.csv", t0, t0), ["pais," + expected.split(",", 1)[1], GOOD])])
    assert [r["file_name"] for r in X.header_mismatch_report(lines).collect()] == ["es.csv"]
