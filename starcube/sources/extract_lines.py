"""Raw extract files, one row per physical line, parsed into typed staging rows.

A **delivery** is the set of lines sharing ``file_name`` and ``received_at``.
Line 1 of every delivery is its header and is not a record; empty lines are
skipped.  Records bind by position to the 25 source columns.  A record is
bad when it has other than 25 fields or a field that cannot be stored in its
column; a delivery with any bad record is rejected whole (quarantined) and
contributes no staging rows.

All parsing is column expressions (one ``regexp_extract_all`` per line plus
casts), so it runs in the executors' generated code.  Delivery verdicts are
an aggregation per delivery joined back to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.csvfields import (
    INTEGER_PATTERN,
    field_is_bad,
    field_value,
    record_values,
    typed_record,
)
from starcube.layout import SOURCE_COLUMNS, SOURCE_NAMES, TEXT_LIMITS
from starcube.operators.sizing import written_side

DELIVERY = ["file_name", "received_at"]
FIELD_COUNT = len(SOURCE_COLUMNS)

# Seconds after extraction beyond which a delivery is late (30 days).
LATE_AFTER_SECONDS = 30 * 24 * 3600


def is_record(lines: DataFrame):
    """Lines that are records: not a header (line 1) and not empty."""
    return (F.col("line_no") != 1) & (F.col("line") != "")


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over the cluster's cores when the scan yields fewer partitions than cores.

    Parsing is CPU-bound per line; a few large files stored as single row
    groups would otherwise be parsed by a handful of tasks.  Large inputs
    already split into many partitions are left as they are.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(cores) if lines.rdd.getNumPartitions() < cores else lines


def tokenized_fields(lines: DataFrame) -> DataFrame:
    """Lines with ``__values``, their unquoted field values."""
    return lines.withColumn("__values", record_values(F.col("line")))


def tokenized_records(lines: DataFrame) -> DataFrame:
    """Record lines with ``__values`` (unquoted field values) and ``field_count``."""
    recs = tokenized_fields(spread(lines.filter(is_record(lines))))
    return recs.withColumn("field_count", F.size("__values").cast("int"))


def parsed_records(lines: DataFrame) -> DataFrame:
    """Every record with its 25 typed values, ``bad`` (the record cannot be stored) and its fields' flags."""
    recs = tokenized_records(lines)
    typed = recs.select("*", *typed_record(F.col("__values")))
    flags = [
        (typed[name].isNull() & field_value(F.col("__values"), i).isNotNull()) if t != "string"
        else F.coalesce(F.length(name) > F.lit(TEXT_LIMITS[name]), F.lit(False)) if name in TEXT_LIMITS
        else F.lit(False)
        for i, (name, t) in enumerate(SOURCE_COLUMNS)
    ]
    bad = F.col("field_count") != F.lit(FIELD_COUNT)
    for f in flags:
        bad = bad | f
    return typed.withColumn("bad", bad)


def delivery_verdicts(lines: DataFrame) -> DataFrame:
    """One row per delivery: records, bad records, first bad line, extraction time, cleanliness."""
    recs = parsed_records(lines).select(*DELIVERY, "line_no", "bad")
    per_delivery_records = recs.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("bad").alias("bad_records"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
    )
    deliveries = lines.groupBy(*DELIVERY).agg(F.min("extracted_at").alias("extracted_at"))
    verdicts = deliveries.join(per_delivery_records, DELIVERY, "left").select(
        *DELIVERY, "extracted_at",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("bad_records", F.lit(0)).cast("long").alias("bad_records"),
        F.col("first_bad_line").cast("int"),
    )
    return verdicts.withColumn("clean", F.col("bad_records") == 0)


def staged_records(lines: DataFrame, extra: tuple[str, ...] = (), clean: DataFrame | None = None) -> DataFrame:
    """Typed rows of every record of every clean delivery (a redelivered file appears again).

    Columns: file_name, received_at, line_no, ``extra`` lineage columns, the
    25 source columns.  ``clean`` (file_name, received_at) may pass the clean
    deliveries when they are already known.
    """
    recs = parsed_records(lines)
    if clean is None:
        clean = delivery_verdicts(lines).filter("clean").select(*DELIVERY)
    kept = recs.join(written_side(clean), DELIVERY, "left_semi")
    return kept.select(*DELIVERY, "line_no", *extra, *SOURCE_NAMES)


def quarantined_deliveries(lines: DataFrame) -> DataFrame:
    """Rejected deliveries with their first bad line and number of bad records."""
    return delivery_verdicts(lines).filter(~F.col("clean")).select(
        *DELIVERY, "first_bad_line", "bad_records", "records")


def field_count_errors(lines: DataFrame) -> DataFrame:
    """Record lines whose CSV field count is not 25."""
    recs = tokenized_records(lines)
    return recs.filter(F.col("field_count") != FIELD_COUNT).select(
        "line_id", "file_name", "line_no", "field_count")


def domain_violations(lines: DataFrame) -> DataFrame:
    """One row per non-empty field of a 25-field record that cannot be stored in its column."""
    # Arrays are exploded directly: a filter on the computed hits would be pushed
    # below the projection and evaluate the field parsing a second time.
    recs = tokenized_records(lines)
    values = F.col("__values")
    hits = F.array(*[
        F.when(field_is_bad(name, field_value(values, i), t) & (field_value(values, i) != ""),
               F.struct(F.lit(name).alias("column_name"), field_value(values, i).alias("raw_value")))
        for i, (name, t) in enumerate(SOURCE_COLUMNS)
    ])
    found = F.when(F.col("field_count") == F.lit(FIELD_COUNT), F.filter(hits, lambda h: h.isNotNull()))
    empty = F.array().cast("array<struct<column_name:string,raw_value:string>>")
    return recs.select("line_id", F.inline(F.coalesce(found, empty)))


# Expected header: the source column names in order, comma separated.
EXPECTED_HEADER = ",".join(SOURCE_NAMES)


def header_mismatch_report(lines: DataFrame) -> DataFrame:
    """Deliveries whose header (trimmed, lower-cased) is not the source layout's column list."""
    headers = lines.filter(F.col("line_no") == 1)
    return headers.filter(F.lower(F.trim(F.col("line"))) != F.lit(EXPECTED_HEADER)).select(
        *DELIVERY, F.col("line").alias("header"))


def _late(received, extracted):
    seconds = F.unix_micros(received) - F.unix_micros(extracted)
    return seconds > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def file_quality_scorecard(lines: DataFrame) -> DataFrame:
    """Per delivery: records, bad records, clean, late and whether it repeats an earlier delivery."""
    verdicts = delivery_verdicts(lines)
    firsts = verdicts.groupBy("file_name").agg(F.min("received_at").alias("__first"))
    return verdicts.join(firsts, "file_name").select(
        *DELIVERY, "records", "bad_records", "clean",
        _late(F.col("received_at"), F.col("extracted_at")).alias("late"),
        (F.col("received_at") > F.col("__first")).alias("redelivery"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether every delivery has the same (line_no, line) set.

    Deliveries are counted per file from a small per-delivery aggregate; the
    exact content comparison then reads only the lines of files delivered more
    than once: the sets agree exactly when every (line_no, line) pair occurs
    in all of the file's deliveries.
    """
    deliveries = lines.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("__lines"))
    per_file = deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ).filter(F.col("deliveries") > 1)
    repeated = lines.join(per_file.select("file_name", "deliveries"), "file_name")
    pairs = repeated.groupBy("file_name", "line_no", "line").agg(
        F.count_distinct("received_at").alias("__in"), F.max("deliveries").alias("deliveries"))
    differing = pairs.filter(F.col("__in") != F.col("deliveries")).select("file_name").distinct()
    flagged = per_file.join(differing.withColumn("__differs", F.lit(True)), "file_name", "left")
    return flagged.select(
        "file_name", "deliveries", "first_received_at", "last_received_at",
        F.col("__differs").isNull().alias("identical"))


def late_file_report(lines: DataFrame) -> DataFrame:
    """Deliveries received more than 30 days after extraction, with whole days late and record count."""
    per_delivery = lines.groupBy(*DELIVERY).agg(
        F.min("extracted_at").alias("extracted_at"),
        F.count_if(is_record(lines)).alias("records"),
    )
    late = per_delivery.filter(_late(F.col("received_at"), F.col("extracted_at")))
    days = F.floor((F.unix_micros("received_at") - F.unix_micros("extracted_at")) / F.lit(86_400_000_000))
    return late.select("file_name", "received_at", "extracted_at", days.cast("int").alias("late_days"),
                       F.col("records").cast("long"))


# Texts that a type-inferring reader takes as a missing value, besides the empty one.
MISSING_TEXTS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
# A number with an optional decimal point and exponent, blanks allowed around it.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def inferred_types(lines: DataFrame) -> DataFrame:
    """Per delivery and header field: its name, the type its values suggest, and how many are missing.

    Names come from line 1.  Records bind to them by position; surplus fields
    are ignored, absent ones are missing.  A column is BIGINT if no value is
    missing and all are whole numbers in range, DOUBLE if all present values
    are numbers, else STRING, as in a delivery without records.
    """
    names = tokenized_fields(lines.filter("line_no = 1")).select(
        *DELIVERY, F.posexplode("__values").alias("__at", "__name"))
    records = lines.filter(is_record(lines)).groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("__records"))
    fields = tokenized_records(lines).select(*DELIVERY, F.posexplode("__values").alias("__at", "__value"))
    present = fields.filter((F.col("__value") != "") & ~F.col("__value").isin(MISSING_TEXTS))
    whole = F.coalesce(F.col("__value").rlike(INTEGER_PATTERN) & F.col("__value").try_cast("bigint").isNotNull(), F.lit(False))
    seen = present.groupBy(*DELIVERY, "__at").agg(
        F.count(F.lit(1)).alias("__present"), F.bool_and(whole).alias("__whole"),
        F.bool_and(F.col("__value").rlike(NUMBER_PATTERN)).alias("__number"))
    missing = F.coalesce("__records", F.lit(0)) - F.coalesce("__present", F.lit(0))
    kind = (F.when(F.col("__records").isNull(), "STRING")
            .when((missing == 0) & F.col("__whole"), "BIGINT")
            .when(F.coalesce("__number", F.lit(True)), "DOUBLE").otherwise("STRING"))
    return names.join(records, DELIVERY, "left").join(seen, [*DELIVERY, "__at"], "left").select(
        *DELIVERY, (F.col("__at") + 1).alias("position"), F.coalesce("__name", F.lit("")).alias("column_name"),
        kind.alias("inferred_type"), missing.alias("missing"))
