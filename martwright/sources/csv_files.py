"""Read and write CSV, preserving values as their original strings.

Column names come from each file's header, trimmed and lowercased. Quoted fields may contain
commas, line breaks and doubled quotes; backslashes are literal. Empty lines are skipped and short
records are padded with nulls. Extra fields or an unclosed quote fail the load.

Files are scanned as splittable text and parsed with built-in functions. Spark's CSV source cannot
split a file with multiline fields, or distinguish a short record from a long or unclosed one.
"""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.conversions import quoted
from martwright.operators.frames import create_literal_df, union_by_name
from martwright.sources.csv_records import (
    FIELD_PATTERN,
    ends_inside_quotes,
    assemble_records,
)
from martwright.storage.files import (
    FileEntry,
    FileSystem,
    base_name,
    is_hidden,
    escape_glob,
    build_viewfs_alias,
)
from martwright.storage.scratch import ScratchDir

# Strings that spreadsheets and DataFrame libraries use for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "null",
    "NULL",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Sort key column that restores the original record order within a file.
RECORD_ORDER = "__record_order"

_PART_PATH = "_metadata.file_path"


class MalformedCsv(ValueError):
    """Raised when a CSV header is missing or invalid."""


@dataclass(frozen=True)
class Header:
    """The header record of the CSV file, or directory of part files, at `path`."""

    path: str
    uri: str
    line_index: int
    text: str
    columns: Sequence[str]
    reader_options: Mapping[str, str] = field(default_factory=dict, compare=False)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory of part files, each with a header, readable by `read_csv`."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        # In a single-column table, an unquoted null would be an empty line.
        quoteAll=len(df.columns) == 1,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, scratch: ScratchDir, *, ordered: bool = False
) -> DataFrame:
    """Read the CSV at `path` as string columns, adding a `RECORD_ORDER` column if `ordered`."""
    header = read_header(spark, path)
    value_exprs = [
        f"{value_sql(f'get(fields, {index})')} AS {quoted(column)}"
        for index, column in enumerate(header.columns)
    ]
    order_columns = [RECORD_ORDER] if ordered else []
    return read_records(spark, [header], scratch).selectExpr(
        *value_exprs, *order_columns
    )


def read_header(spark: SparkSession, path: str) -> Header:
    fs = FileSystem(spark, path)
    first_lines = (
        fs.first_line(entry.path) for entry in _parts(fs, path) if entry.size
    )
    line_index, text = next(filter(None, first_lines), (0, ""))
    if not text:
        raise MalformedCsv(f"{path} is empty")
    try:
        columns = [
            name.strip().lower() for name in next(csv.reader([text], strict=True))
        ]
    except csv.Error as error:
        raise MalformedCsv(f"cannot read the header of {path}: {error}") from error
    if "" in columns or len(set(columns)) < len(columns):
        raise MalformedCsv(f"the header of {path} has empty or repeated names: {text}")
    return Header(path, fs.uri(path), line_index, text, columns)


def read_records(
    spark: SparkSession, headers: Sequence[Header], scratch: ScratchDir
) -> DataFrame:
    """Read records from multiple files as (source, RECORD_ORDER, record, fields).

    `source` is the file's index in `headers`, and `fields` are still quoted: see `value_sql`.
    A first pass identifies part files with only single-line records, which need no shuffle.
    """
    if not headers:
        return create_literal_df(
            spark, [], "source int, record string, fields array<string>"
        )
    headers = [_alias_hidden_file(spark, header) for header in headers]
    header_text = F.get(F.lit([header.text for header in headers]), "source")
    irregular_parts = _find_irregular_parts(
        _read_lines(spark, headers, F.lit(True)), header_text
    )
    is_irregular = F.col(_PART_PATH).isin(irregular_parts)
    lines = _read_lines(spark, headers, ~is_irregular)
    records = lines.withColumn("record", _strip_carriage_return("line")).drop("line")
    record_dfs = [records.filter(F.col("record") != header_text)]
    if irregular_parts:
        records = assemble_records(
            _read_lines(spark, headers, is_irregular), scratch
        ).withColumns(
            {
                "record": _strip_carriage_return("record"),
                "split": F.lit(0).cast("bigint"),
            }
        )
        header_index = F.get(F.lit([header.line_index for header in headers]), "source")
        record_dfs.append(_skip_header(records, header_index, header_text))
    fields = F.expr(
        f"""if(contains(record, '"'), regexp_extract_all(record || ',', r'({FIELD_PATTERN}),'),"""
        " split(record, ','))"
    )
    sort_key = F.struct("part", "split", "position").alias(RECORD_ORDER)
    return (
        union_by_name(record_dfs)
        .filter("record != ''")
        .withColumn("fields", fields)
        .select(
            "source", sort_key, "record", _validate_field_count(headers).alias("fields")
        )
    )


def value_sql(field: str) -> str:
    """Build SQL that unquotes the CSV field expression `field` and maps null markers to null."""
    markers = ", ".join(f"""'{marker}', '"{marker}"'""" for marker in NULL_MARKERS)
    unquoted = f"""regexp_replace(substring({field}, 2), '"("?)', '$1')"""
    return (
        f"CASE WHEN {field} IN ({markers}) THEN NULL"
        f""" WHEN startswith({field}, '"') THEN {unquoted} ELSE {field} END"""
    )


def _parts(fs: FileSystem, path: str) -> list[FileEntry]:
    """List the file at `path`, even if hidden, or a directory's non-hidden files (no _SUCCESS)."""
    qualified_path = fs.qualified(path)
    return [
        e for e in fs.entries(path) if e.path == qualified_path or not is_hidden(e.name)
    ]


def _alias_hidden_file(spark: SparkSession, header: Header) -> Header:
    """Alias a hidden file such as `_extra.csv`, which Spark skips even when given its path."""
    fs = FileSystem(spark, header.path)
    name = base_name(header.path)
    if not is_hidden(name) or _parts(fs, header.path)[0].name != name:
        return header
    alias, options = build_viewfs_alias(header.uri)
    return replace(header, path=alias, uri=alias, reader_options=options)


def _read_lines(
    spark: SparkSession, headers: Sequence[Header], file_filter: Column
) -> DataFrame:
    """Read lines from part files matching `file_filter` in one scan; `source` indexes `headers`."""
    paths = [escape_glob(header.path) for header in headers]
    options = {
        key: value for header in headers for key, value in header.reader_options.items()
    }
    scan = spark.read.options(**options).text(paths, lineSep="\n").filter(file_filter)
    # Directly above a file scan, these IDs follow line order and are stable across task retries.
    lines = scan.selectExpr(
        f"{_PART_PATH} AS part",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )
    if len(headers) == 1:
        return lines.withColumn("source", F.lit(0))
    uris = [(source, header.uri) for source, header in enumerate(headers)]
    source_lookup = F.broadcast(
        create_literal_df(spark, uris, "source int, uri string")
    )
    parent_dir_sql = (
        "left(part, length(part) - length(substring_index(part, '/', -1)) - 1)"
    )
    candidates = lines.withColumn(
        "uri", F.expr(f"explode(array(part, {parent_dir_sql}))")
    )
    return candidates.join(source_lookup, "uri").drop("uri")


def _find_irregular_parts(lines: DataFrame, header_text: Column) -> list[str]:
    """Return part files with multiline fields or without exactly one line matching the header."""
    part_stats = lines.groupBy("part").agg(
        F.bool_or(ends_inside_quotes(F.col("line"))).alias("spans_lines"),
        F.count_if(_strip_carriage_return("line") == header_text).alias("headers"),
    )
    return [
        row.part for row in part_stats.filter("headers != 1 OR spans_lines").collect()
    ]


def _skip_header(
    records: DataFrame, header_index: Column, header_text: Column
) -> DataFrame:
    is_mismatch = (F.col("position") == header_index) & (F.col("record") != header_text)
    error = F.raise_error(
        F.concat("part", F.lit(" has another header than the other parts"))
    )
    return records.filter(
        F.when(is_mismatch, error).otherwise(F.col("position") > header_index)
    )


def _validate_field_count(headers: Sequence[Header]) -> Column:
    num_columns = F.get(F.lit([len(header.columns) for header in headers]), "source")
    error = F.raise_error(
        F.concat(F.lit("surplus fields in "), "part", F.lit(": "), "record")
    )
    return F.when(F.size("fields") > num_columns, error).otherwise(F.col("fields"))


def _strip_carriage_return(column: str) -> Column:
    return F.expr(
        f"if(endswith({column}, char(13)), left({column}, length({column}) - 1), {column})"
    )
