"""Bands and recodes as plain ``CASE WHEN`` column expressions (no Python UDFs).

A band compares its input against thresholds in order; comparisons are
strict, the first match wins and a NULL input falls through to the last
label.  The labels are output values of the summaries and are kept verbatim.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(col: ColumnOrName, rules: Sequence[tuple[str, float | int, str]], otherwise: str) -> Column:
    """Label ``col`` by the first rule ``(op, threshold, label)`` it satisfies.

    ``op`` is ``">"`` or ``"<"``.  NULL satisfies no rule and gets ``otherwise``.
    """
    c = _col(col)
    expr = None
    for op, threshold, label in rules:
        cond = c > F.lit(threshold) if op == ">" else c < F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def recode(col: ColumnOrName, mapping: dict[str, int | str], default: int | str) -> Column:
    """Map exact values of ``col`` to codes; anything else, NULL included, gets ``default``."""
    c = _col(col)
    expr = None
    for value, code in mapping.items():
        cond = c == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


# Numeric region codes of the regional model; every other label, NULL included, is 0.
REGION_CODES: dict[str, int] = {
    "NORTH AMERICA": 1,
    "EUROPE": 2,
    "ASIA": 3,
    "SOUTH AMERICA": 4,
    "AFRICA": 5,
    "OCEANIA": 6,
}


def region_code(col: ColumnOrName) -> Column:
    """Integer region code by exact match, no trimming or case folding."""
    return recode(col, REGION_CODES, 0).cast("int")


def region_code_text(col: ColumnOrName) -> Column:
    """The region code as text ('0'..'6'), as stored in the regional region dimension."""
    return region_code(col).cast("string")


# Band presets: (operator, threshold, label) in order, then the fall-through label.
def obesity_band(col: ColumnOrName = "obesity_rate") -> Column:
    return band(col, [(">", 25, "Alta"), (">", 15, "Media")], "Baja")


def smoking_band(col: ColumnOrName = "smoking_rate") -> Column:
    return band(col, [(">", 30, "Alta"), (">", 20, "Media")], "Baja")


def screening_band(col: ColumnOrName = "screening_rate") -> Column:
    return band(col, [(">", 60, "Alta"), (">", 30, "Media")], "Baja")


def expenditure_band(col: ColumnOrName = "healthcare_expenditure") -> Column:
    return band(col, [(">", 5000, "Alto"), (">", 2000, "Medio")], "Bajo")


def diagnosis_age_band(col: ColumnOrName = "average_diagnosis_age") -> Column:
    return band(col, [("<", 50, "Temprana"), ("<", 60, "Media")], "Tardía")


def obesity_flag(col: ColumnOrName = "obesity_rate") -> Column:
    return band(col, [(">", 25, "Alta")], "Normal")


def smoking_flag(col: ColumnOrName = "smoking_rate") -> Column:
    return band(col, [(">", 30, "Alta")], "Normal")
