"""Parse and validate change feed messages, each holding a raw row's full after-image as JSON.

Parsing and validation are plain projections, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conversions import cast_failures_sql
from martwright.schema import FEED_TABLES, RawTable
from martwright.storage.files import escape_glob

MESSAGE_SCHEMA = (
    "message_id bigint, arrived_at timestamp_ltz, event_time timestamp_ltz, "
    "source_table string, payload string"
)
# The audit table for rejected messages.
FEED_QUARANTINE = "feed_quarantine"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# The key is random so that a payload cannot spoof the JSON wrapper around it.
_PAYLOAD_WRAPPER_KEY = f"seal_{uuid4().hex}"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages stored as Parquet at `path`."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(escape_glob(path))


def filter_messages_by_table(feed: DataFrame, tables: Sequence[RawTable]) -> DataFrame:
    return feed.filter(F.col("source_table").isin(*(table.name for table in tables)))


def validate_messages(
    feed: DataFrame, tables: Sequence[RawTable] = FEED_TABLES
) -> DataFrame:
    """Add parsed `fields` to each message, plus a `reason` and `column_name` if it is invalid.

    The reason is the first match among `unknown_table` (not in `tables`), `bad_json`,
    `missing_key` and `bad_value` (staging would reject it). Invalid messages never fail the job.
    """
    table_names = ", ".join(f"'{table.name}'" for table in tables)
    missing_key = _missing_key_sql(tables)
    bad_value = _invalid_value_sql(tables)
    reason = f"""
        CASE WHEN source_table IS NULL OR source_table NOT IN ({table_names}) THEN 'unknown_table'
             WHEN fields IS NULL THEN 'bad_json'
             WHEN missing_key IS NOT NULL THEN 'missing_key'
             WHEN bad_value IS NOT NULL THEN 'bad_value' END"""
    return (
        _with_parsed_fields(feed, tables)
        .selectExpr("*", f"{missing_key} AS missing_key", f"{bad_value} AS bad_value")
        .selectExpr(
            "* EXCEPT (missing_key, bad_value)",
            f"{reason} AS reason",
            "if(fields IS NULL, NULL, coalesce(missing_key, bad_value)) AS column_name",
        )
    )


def extract_valid_changes(validated_feed: DataFrame, table: RawTable) -> DataFrame:
    """Return valid changes for `table`: its string columns, then the message ID and timestamps."""
    return validated_feed.filter(
        f"source_table = '{table.name}' AND reason IS NULL"
    ).selectExpr(
        *(f"fields.{column}" for column in table.columns),
        "* EXCEPT (source_table, payload, fields, reason, column_name)",
    )


def parse_table_changes(feed: DataFrame, table: RawTable) -> DataFrame:
    """Validate the raw feed and apply `extract_valid_changes`, for jobs that consume one table."""
    return extract_valid_changes(
        validate_messages(filter_messages_by_table(feed, [table]), [table]), table
    )


def get_rejected_messages(validated_feed: DataFrame) -> DataFrame:
    """Return invalid messages unchanged, with their `reason` and `column_name`."""
    return validated_feed.filter("reason IS NOT NULL").drop("fields")


def extract_unvalidated_rows(feed: DataFrame, table: RawTable) -> DataFrame:
    """Return each JSON object payload for `table` as a raw row, without checking keys or values."""
    parsed = _with_parsed_fields(filter_messages_by_table(feed, [table]), [table])
    return parsed.filter("fields IS NOT NULL").select("fields.*")


def split_by_arrival(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a stored feed into `num_batches` batches of similar size, ordered by arrival time."""
    if num_batches < 1:
        raise ValueError(f"there must be at least one batch, not {num_batches}")
    arrival = F.unix_micros("arrived_at")
    quantiles = [index / num_batches for index in range(1, num_batches)]
    bounds = (
        feed.select(F.percentile_approx(arrival, quantiles)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [feed]
    inner_predicates = [
        (arrival > low) & (arrival <= high) for low, high in pairwise(bounds)
    ]
    return [
        feed.filter(predicate)
        for predicate in [arrival <= bounds[0], *inner_predicates, arrival > bounds[-1]]
    ]


def _with_parsed_fields(feed: DataFrame, tables: Sequence[RawTable]) -> DataFrame:
    """Add a `fields` struct of the tables' columns; null unless the payload is one JSON object."""
    # Wrapping the parse in explode() stops later filters from reparsing the payload per field.
    parsed = feed.withColumn(
        "parsed", F.explode(F.array(_parse_wrapped_payload(tables)))
    )
    objects = F.col(f"parsed.{_PAYLOAD_WRAPPER_KEY}")
    has_sentinel = (F.size(objects) == 2) & F.get(objects, 1)[
        _PAYLOAD_WRAPPER_KEY
    ].isNotNull()
    fields = F.when(
        F.isnull("parsed.corrupt") & has_sentinel,
        F.get(objects, 0).dropFields(_PAYLOAD_WRAPPER_KEY),
    )
    return parsed.withColumn("fields", fields).drop("parsed")


def _parse_wrapped_payload(tables: Sequence[RawTable]) -> Column:
    # Spark ignores anything after the first JSON value. Wrap the payload in an array ending in a
    # sentinel: the payload is exactly one value only if the sentinel is the second element.
    document = F.concat(
        F.lit(f'{{"{_PAYLOAD_WRAPPER_KEY}": ['),
        "payload",
        F.lit(f', {{"{_PAYLOAD_WRAPPER_KEY}": ""}}]}}'),
    )
    columns = dict.fromkeys(column for table in tables for column in table.columns)
    fields = ", ".join(
        f"{column}: string" for column in (*columns, _PAYLOAD_WRAPPER_KEY)
    )
    return F.from_json(
        document,
        f"{_PAYLOAD_WRAPPER_KEY} array<struct<{fields}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _missing_key_sql(tables: Sequence[RawTable]) -> str:
    """Build SQL that returns the name of a message's first null key column."""
    branches = [
        f"WHEN source_table = '{table.name}' AND fields.{column} IS NULL THEN '{column}'"
        for table in tables
        for column in table.key
    ]
    return f"CASE {' '.join(branches)} END"


def _invalid_value_sql(tables: Sequence[RawTable]) -> str:
    """Build SQL that returns the name of a message's first strict column that fails to cast."""
    branches = []
    for table in tables:
        value_structs = [
            f"struct('{column}' AS column_name, fields.{column} AS value, '{logical_type}' AS kind)"
            for column, logical_type in table.strict_columns.items()
        ]
        if value_structs:
            branches.append(
                f"WHEN '{table.name}' THEN array({', '.join(value_structs)})"
            )
    if not branches:
        return "string(NULL)"
    cast_failures = cast_failures_sql(f"CASE source_table {' '.join(branches)} END")
    return f"get({cast_failures}, 0).column_name"
