"""Jobs without reference SQL against independent plain-Python computations on the test tables."""

from __future__ import annotations

import csv
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import numpy as np
from pyspark.sql import functions as F

from starcube.layout import SOURCE_COLUMNS, TEXT_LIMITS
from starcube.operators import registry
from starcube.sources import extract_lines as X
from starcube.sources.tables import country_registry, indicator_lines, indicator_rows

INT_RANGES = {"int": (-(2 ** 31), 2 ** 31 - 1), "bigint": (-(2 ** 63), 2 ** 63 - 1)}


def _field_bad(name: str, sql_type: str, value: str | None) -> bool:
    if value is None:
        return False
    if sql_type == "string":
        return name in TEXT_LIMITS and len(value) > TEXT_LIMITS[name]
    if sql_type in INT_RANGES:
        if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", value):
            return True
        lo, hi = INT_RANGES[sql_type]
        return not lo <= int(value) <= hi
    if not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*", value):
        return True
    precision, scale = (int(x) for x in sql_type[len("decimal("):-1].split(","))
    try:
        rounded = Decimal(value.strip()).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return True
    return len(rounded.as_tuple().digits) > precision and rounded != 0


def _python_parse(rows):
    """Per record line: (line_id, delivery, line_no, fields or None if the count is wrong, bad fields)."""
    out = []
    for r in rows:
        if r["line_no"] == 1 or r["line"] == "":
            continue
        fields = next(csv.reader([r["line"]], quoting=csv.QUOTE_NOTNULL))
        delivery = (r["file_name"], r["received_at"])
        if len(fields) != len(SOURCE_COLUMNS):
            out.append((r["line_id"], delivery, r["line_no"], None, []))
            continue
        bad = [(name, v) for (name, t), v in zip(SOURCE_COLUMNS, fields) if _field_bad(name, t, v)]
        out.append((r["line_id"], delivery, r["line_no"], fields, bad))
    return out


def test_extract_parsing_matches_python_csv(spark, small):
    lines = indicator_lines(spark, small)
    parsed = _python_parse(lines.collect())
    expected_violations = {(lid, name, v) for lid, _, _, fields, bad in parsed if fields for name, v in bad
                           if v != ""}
    got = {tuple(r) for r in X.domain_violations(lines).collect()}
    assert got == expected_violations
    per_delivery = defaultdict(lambda: [0, 0])
    for _, delivery, _, fields, bad in parsed:
        per_delivery[delivery][0] += 1
        per_delivery[delivery][1] += int(fields is None or bool(bad))
    card = {(r["file_name"], r["received_at"]): (r["records"], r["bad_records"])
            for r in X.file_quality_scorecard(lines).collect()}
    assert {k: tuple(v) for k, v in per_delivery.items()} == {k: v for k, v in card.items() if v[0] > 0}
    staged = Counter((r["file_name"], r["received_at"]) for r in X.staged_records(lines).collect())
    assert staged == Counter({k: v[0] for k, v in per_delivery.items() if v[1] == 0})
    first_bad = {}
    for _, delivery, line_no, fields, bad in parsed:
        if fields is None or bad:
            first_bad[delivery] = min(first_bad.get(delivery, line_no), line_no)
    quarantined = {(r["file_name"], r["received_at"]): r["first_bad_line"]
                   for r in X.quarantined_deliveries(lines).collect()}
    assert quarantined == first_bad


def _norm(s):
    return unicodedata.normalize("NFC", s).strip().casefold()


def test_unknown_names_and_variants_match_python(spark, small):
    src = indicator_rows(spark, small)
    reg = country_registry(spark, small)
    known = {_norm(n) for r in reg.collect() for n in [r["country_name"], *(r["aliases"] or [])]}
    counts = Counter(r["country"] for r in src.select("country").collect() if r["country"] is not None)
    expected_unknown = {(c, n) for c, n in counts.items() if _norm(c) not in known}
    assert {tuple(r) for r in registry.unknown_countries(src, reg).collect()} == expected_unknown
    groups = defaultdict(set)
    for c in counts:
        groups[_norm(c)].add(c)
    expected_variants = {(k, c, counts[c]) for k, cs in groups.items() if len(cs) > 1 for c in cs}
    assert {tuple(r) for r in registry.country_name_variants(src).collect()} == expected_variants


def test_top_countries_rank_by_python_counts(spark, small):
    from starcube.operators import profiling

    src = indicator_rows(spark, small)
    counts = Counter(r["country"] for r in src.select("country").collect())
    total = sum(counts.values())
    ranked = sorted(((c, n) for c, n in counts.items() if c is not None), key=lambda cn: (-cn[1], cn[0].encode()))
    expected = [(i + 1, c, n, n / total) for i, (c, n) in enumerate(ranked[:10])]
    got = [tuple(r) for r in profiling.top_countries_by_rows(src).orderBy("rank").collect()]
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert all(abs(g[3] - e[3]) < 1e-12 for g, e in zip(got, expected))
    assert src.filter(F.col("country").isNull()).count() > 0
