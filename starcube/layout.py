"""The 25-column source layout of the indicator extract and the star built from it.

The layout is positional: extract files bind fields to these columns by
position, whatever their header says.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Source columns in file order with their declared SQL types.
SOURCE_COLUMNS: list[tuple[str, str]] = [
    ("country", "string"),
    ("region", "string"),
    ("hdi_category", "string"),
    ("population", "bigint"),
    ("screening_rate", "decimal(5,2)"),
    ("median_age", "int"),
    ("urbanization_rate", "decimal(5,2)"),
    ("healthcare_expenditure", "decimal(10,2)"),
    ("gdp_per_capita", "decimal(10,2)"),
    ("obesity_rate", "decimal(5,2)"),
    ("smoking_rate", "decimal(5,2)"),
    ("alcohol_consumption", "decimal(5,2)"),
    ("physical_activity_rate", "decimal(5,2)"),
    ("family_history_rate", "decimal(5,2)"),
    ("breastfeeding_rate", "decimal(5,2)"),
    ("average_diagnosis_age", "int"),
    ("survival_rate", "decimal(5,2)"),
    ("access_to_care", "decimal(5,2)"),
    ("education_level", "string"),
    ("women_population", "bigint"),
    ("breast_cancer_cases", "int"),
    ("breast_cancer_deaths", "int"),
    ("cases_per_100k", "decimal(7,2)"),
    ("deaths_per_100k", "decimal(7,2)"),
    ("mortality_rate", "decimal(5,2)"),
]

SOURCE_NAMES: list[str] = [name for name, _ in SOURCE_COLUMNS]
SOURCE_TYPES: dict[str, str] = dict(SOURCE_COLUMNS)

# Declared text lengths (VARCHAR(n)) of the warehouse, in characters.
TEXT_LIMITS: dict[str, int] = {
    "country": 100,
    "region": 50,
    "hdi_category": 20,
    "education_level": 20,
}

# Measures copied unchanged from a source row into its fact rows, in table order.
MEASURES: list[str] = [
    "population",
    "women_population",
    "breast_cancer_cases",
    "breast_cancer_deaths",
    "cases_per_100k",
    "deaths_per_100k",
    "mortality_rate",
    "average_diagnosis_age",
    "survival_rate",
]

# Every fact row is stamped with this reporting year.
FACT_YEAR = 2023

RISK_RATES: list[str] = [
    "obesity_rate",
    "smoking_rate",
    "alcohol_consumption",
    "physical_activity_rate",
    "family_history_rate",
    "breastfeeding_rate",
]


def spark_type(sql_type: str) -> T.DataType:
    """Spark data type of a layout type name."""
    simple = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType()}
    if sql_type in simple:
        return simple[sql_type]
    precision, scale = sql_type[len("decimal("):-1].split(",")
    return T.DecimalType(int(precision), int(scale))


def source_schema(prefix: list[T.StructField] | None = None) -> T.StructType:
    """Spark schema of the 25 typed source columns, optionally led by extra fields."""
    fields = list(prefix or [])
    for name, sql_type in SOURCE_COLUMNS:
        fields.append(T.StructField(name, spark_type(sql_type), True))
    return T.StructType(fields)


@dataclass(frozen=True)
class Dimension:
    """A dimension of the star: a surrogate key over distinct attribute tuples.

    ``columns`` maps output attribute names to source column names.  ``lookup``
    lists the output attributes a source row is matched on when building the
    fact with full keys; ``partial_lookup`` the subset used by partial-key loads.
    """

    name: str
    key: str
    columns: dict[str, str]
    lookup: tuple[str, ...]
    partial_lookup: tuple[str, ...] = ()
    attributes: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "attributes", tuple(self.columns))

    def source_of(self, attribute: str) -> str:
        return self.columns[attribute]


DIM_COUNTRY = Dimension(
    name="dim_country",
    key="country_id",
    columns={
        "country_name": "country",
        "region": "region",
        "hdi_category": "hdi_category",
        "urbanization_rate": "urbanization_rate",
        "gdp_per_capita": "gdp_per_capita",
    },
    lookup=("country_name",),
    partial_lookup=("country_name",),
)

DIM_DEMOGRAPHICS = Dimension(
    name="dim_demographics",
    key="demo_id",
    columns={"median_age": "median_age", "education_level": "education_level"},
    lookup=("median_age", "education_level"),
    partial_lookup=("median_age", "education_level"),
)

DIM_HEALTH_FACTORS = Dimension(
    name="dim_health_factors",
    key="factor_id",
    columns={c: c for c in RISK_RATES},
    lookup=tuple(RISK_RATES),
    partial_lookup=("obesity_rate", "smoking_rate"),
)

DIM_HEALTHCARE = Dimension(
    name="dim_healthcare",
    key="healthcare_id",
    columns={
        "healthcare_expenditure": "healthcare_expenditure",
        "screening_rate": "screening_rate",
        "access_to_care": "access_to_care",
    },
    lookup=("healthcare_expenditure", "screening_rate", "access_to_care"),
    partial_lookup=("healthcare_expenditure", "screening_rate"),
)

STAR_DIMENSIONS: tuple[Dimension, ...] = (
    DIM_COUNTRY,
    DIM_DEMOGRAPHICS,
    DIM_HEALTH_FACTORS,
    DIM_HEALTHCARE,
)

# Columns whose NULL drops a source row from the full-key fact: the country name
# and every column of the other three dimensions.
FULL_KEY_COLUMNS: list[str] = ["country"] + [
    d.source_of(a) for d in STAR_DIMENSIONS[1:] for a in d.lookup
]

# Columns whose NULL drops a source row from the partial-key fact.
PARTIAL_KEY_COLUMNS: list[str] = ["country"] + [
    d.source_of(a) for d in STAR_DIMENSIONS[1:] for a in d.partial_lookup
]

# Columns of a returned fact row: lineage, the matched country tuple, year, measures.
FACT_ROW_COLUMNS: list[str] = (
    ["country_name", "region", "hdi_category", "urbanization_rate", "gdp_per_capita", "year"]
    + MEASURES
)
