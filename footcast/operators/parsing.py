"""Parsing and validation of raw comma-separated lines into typed rows.

Test files start with a header line and end each line with a period; train files do neither. Fields are unquoted, and
surrounding whitespace is ignored. A line is valid if it has the expected field count, its numeric features are plain
decimal numbers, and its categories and label are not empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    when,
)

from footcast.feature_spec import FeatureSpec
from footcast.functions.text import normalize_delimiters, strip_trailing_period
from footcast.sources.tfrecord.schema import column_name

NUMBER = r"\A-?[0-9]{1,9}(?:\.[0-9]+)?\z"

_TYPE_PATTERNS = {"FLOAT": NUMBER, "INT": r"\A-?[0-9]{1,18}\z"}
_ERROR_COLUMNS = ["file_name", "line_no", "line", "num_fields", "reason", "field_name"]


def validate_lines(lines: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return one validated row per non-header line, as input to ``select_valid_lines`` and ``rejected_lines``.

    Raw text is retained only for invalid lines to reduce storage.
    """
    return check_every_line(drop_headers(lines), spec, "line_no")


def drop_headers(lines: DataFrame) -> DataFrame:
    return lines.where(~((col("dataset") == "test") & (col("line_no") == 1)))


def check_every_line(lines: DataFrame, spec: FeatureSpec, place: str) -> DataFrame:
    """Apply the checks of ``validate_lines`` to every line; the ``place`` column holds its position in the file."""
    is_test = col("dataset") == "test"
    line = col("line")
    numeric_cols = {name: _field(spec, name).try_cast("double") for name in spec.scaled}
    for name in spec.optional_numeric:
        numeric_cols[name] = when(_field(spec, name).rlike(NUMBER), numeric_cols[name])
    cols = numeric_cols | {
        name: _field(spec, name)
        for name in (*spec.categories, *spec.passed_through, spec.label)
    }
    return (
        lines.withColumn(
            "text", when(is_test, strip_trailing_period(line)).otherwise(line)
        )
        .withColumn("fields", split(normalize_delimiters(col("text")), ","))
        # Use a generator so the split runs once; otherwise Spark inlines it into every downstream filter that uses it.
        .withColumn("fields", explode(array("fields")))
        .withColumn("fault", _first_validation_error(spec))
        .select(
            "line_id",
            "dataset",
            *(expr.alias(column_name(name)) for name, expr in cols.items()),
            "file_name",
            place,
            when(isnotnull("fault"), line).alias("line"),
            size("fields").alias("num_fields"),
            "fault.reason",
            get(lit(list(spec.fields)), "fault.position").alias("field_name"),
        )
    )


def select_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return valid rows with ``line_id``, ``dataset``, numbers as doubles, and categories and label as trimmed strings.

    Optional numeric fields are null when missing or malformed.
    """
    return validated_lines.where(isnull("reason")).drop(*_ERROR_COLUMNS)


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return invalid lines verbatim, with their location, first failure ``reason`` and leftmost field affected by it."""
    return validated_lines.where(isnotnull("reason")).select("line_id", *_ERROR_COLUMNS)


def parse_lines(lines: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Parse raw lines and return only the valid rows; see ``select_valid_lines``."""
    return select_valid_lines(validate_lines(lines, spec))


def _first_validation_error(spec: FeatureSpec) -> Column:
    """Return the first failed check's ``reason`` and field ``position`` (-1 if line-level), or null for a valid line."""
    patterns = dict.fromkeys(spec.numeric, NUMBER) | {
        name: _TYPE_PATTERNS.get(dtype) for name, dtype in spec.passed_through.items()
    }
    numeric_patterns = sorted(
        (spec.fields.index(name), pattern)
        for name, pattern in patterns.items()
        if pattern
    )
    string_indices = sorted(map(spec.fields.index, [*spec.categories, spec.label]))
    checks = [
        ("blank", -1, "size(fields) = 1 AND get(fields, 0) = ''"),
        ("field_count", -1, f"size(fields) <> {len(spec.fields)}"),
        *(
            ("bad_number", idx, f"get(fields, {idx}) NOT RLIKE r'{pattern}'")
            for idx, pattern in numeric_patterns
        ),
        *(("empty_field", idx, f"get(fields, {idx}) = ''") for idx in string_indices),
    ]
    cases = (
        f"WHEN {cond} THEN struct('{reason}' AS reason, {idx} AS position)"
        for reason, idx, cond in checks
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def _field(spec: FeatureSpec, name: str) -> Column:
    return get("fields", spec.fields.index(name))
