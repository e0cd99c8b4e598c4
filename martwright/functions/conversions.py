"""Cast raw strings to timestamps and numbers.

Spark's casts are too permissive (a time-only string gets today's date) and depend on the session
time zone and ANSI mode, so each cast here is guarded by a regex and independent of session config.
Casts are built as SQL strings because view definitions and merge keys are stored in that form.
"""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted input formats. All of them allow surrounding whitespace.
INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?"
REAL_PATTERN = r"[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
DATE_TIME_PATTERN = DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"


class LogicalType(StrEnum):
    """The logical data type of a raw string column."""

    TEXT = "string"
    WHOLE = "bigint"
    MONEY = "decimal"
    REAL = "double"
    TIMESTAMP = "timestamp"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def matches_sql(text: str, pattern: str) -> str:
    """Build SQL to test if `text` fully matches `pattern`, ignoring surrounding whitespace."""
    return rf"{text} RLIKE r'\A\s*{pattern}\s*\z'"


def lenient_sql(text: str, kind: LogicalType) -> str:
    """Build SQL that casts the expression `text` to `kind`, returning null on failure.

    Numbers are rounded half away from zero. Money uses precision 28 so that additions and sums
    preserve all nine decimal places. Timestamps are UTC, and date-only values map to midnight.
    """
    match kind:
        case LogicalType.TEXT:
            return text
        case LogicalType.WHOLE:
            # Spark assumes up to 20 digits fit a bigint and would optimize away the overflow check.
            casts = {
                NUMBER_PATTERN: f"try_cast(try_cast({text} AS decimal(21, 0)) AS bigint)"
            }
        case LogicalType.MONEY:
            casts = {NUMBER_PATTERN: f"try_cast({text} AS decimal(28, 9))"}
        case LogicalType.REAL:
            casts = {REAL_PATTERN: f"try_cast({text} AS double)"}
        case LogicalType.TIMESTAMP:
            casts = {
                DATE_TIME_PATTERN: f"try_cast(concat({text}, 'Z') AS timestamp_ltz)",
                DATE_PATTERN: f"timestamp_seconds(unix_date(try_cast({text} AS date)) * 86400L)",
            }
    branches = [
        f"WHEN {matches_sql(text, pattern)} THEN {cast}"
        for pattern, cast in casts.items()
    ]
    return f"CASE {' '.join(branches)} END"


def cast_or_null(column: str, kind: LogicalType) -> Column:
    """Cast the string `column` to `kind`, returning null on failure."""
    return F.expr(lenient_sql(column, kind))


def cast_failures_sql(values: str) -> str:
    """Build SQL that filters `values`, an array of (column_name, value, kind), to failed casts.

    A single array filter handles any number of columns. One branch per column would make the
    generated code too large for the JVM to compile.
    """
    logical_types = (LogicalType.TIMESTAMP, LogicalType.MONEY, LogicalType.WHOLE)
    failure_branches = " ".join(
        f"WHEN '{t}' THEN {lenient_sql('v.value', t)} IS NULL" for t in logical_types
    )
    return f"filter({values}, v -> v.value IS NOT NULL AND CASE v.kind {failure_branches} END)"


def strict_sql(column: str, kind: LogicalType) -> str:
    """Build SQL that casts `column` to `kind`. Nulls pass through; invalid values fail the job."""
    if kind is LogicalType.TEXT:
        return column
    error_sql = (
        f"raise_error(concat('cannot convert {column} to {kind}: [', {column}, ']'))"
    )
    return f"coalesce({lenient_sql(column, kind)}, if({column} IS NULL, NULL, {error_sql}))"
