"""Assemble CSV lines into records when quoted fields span multiple lines.

Spark's multiline mode reads each file in one task, because a task that starts mid-file cannot know
whether it is inside quotes. Here each file split is evaluated for both start states, and a prefix
scan over the splits resolves the actual state, so a file of any size can be read in parallel.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.storage.scratch import ScratchDir

# Patterns for a field's quoted content and for a whole field. Only a leading quote starts quoting.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'

# Assume an unmatched quote if the file splits fully covered by one record exceed this total size.
MAX_RECORD_BYTES = 256 * 2**20

_FILE_KEY = ["source", "part"]
_SPLIT_KEY = [*_FILE_KEY, "split"]


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line that starts a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def assemble_records(lines: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Convert (source, part, split, position, line) to (source, part, position, record).

    `split` and `position` order the lines of a file. In the result, `position` is the zero-based
    record index within the file, including empty records. The job fails if a quote is never
    closed, or stays open long enough to make a record too large for one task.
    """
    line_states = scratch.materialize(_track_quote_states(lines))
    indexed_lines = line_states.join(
        scratch.materialize(_compute_split_start_states(line_states)), _SPLIT_KEY
    ).selectExpr(
        *_SPLIT_KEY,
        "position AS line_position",
        "line",
        "records_before + if(starts_inside, record_if_inside, record_if_outside) AS position",
        "if(starts_inside, whole_if_inside, whole_if_outside) AS whole",
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split", "line_position", "line"))
    )
    multiline_records = (
        indexed_lines.filter("NOT whole")
        .groupBy(*_FILE_KEY, "position")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("record"))
    )
    single_line_records = indexed_lines.filter("whole").selectExpr(
        *_FILE_KEY, "position", "line AS record"
    )
    return single_line_records.unionByName(multiline_records)


def _track_quote_states(lines: DataFrame) -> DataFrame:
    """Add each line's ending quote state, record index within its split and complete-record flag,
    for both possible start states of the split (outside and inside quotes)."""
    line = F.col("line")
    stays_inside = ~line.contains('"') | ends_inside_quotes(F.concat(F.lit('"'), line))
    steps = lines.withColumns(
        {
            "open_if_outside": ends_inside_quotes(line).cast("int"),
            "open_if_inside": stays_inside.cast("int"),
        }
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("position")
    record_columns = {}
    for start_state, state_name in enumerate(["outside", "inside"]):
        is_open = F.col(f"open_if_{state_name}")
        record_columns[f"record_if_{state_name}"] = _exclusive_running_sum(
            1 - is_open, split_window
        )
        record_columns[f"whole_if_{state_name}"] = (
            is_open + F.lag(is_open, 1, start_state).over(split_window) == 0
        )
    return _accumulate_quote_state(steps, split_window).withColumns(record_columns)


def _compute_split_start_states(line_states: DataFrame) -> DataFrame:
    """Compute whether each split starts inside quotes and how many records end before it."""
    splits = line_states.groupBy(*_SPLIT_KEY).agg(
        F.max_by("open_if_outside", "position").alias("open_if_outside"),
        F.max_by("open_if_inside", "position").alias("open_if_inside"),
        F.sum(1 - F.col("open_if_outside")).alias("records_if_outside"),
        F.sum(1 - F.col("open_if_inside")).alias("records_if_inside"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy(*_FILE_KEY).orderBy("split")
    has_unclosed_quote = F.lead("split").over(file_window).isNull() & (
        F.col("open_if_outside") == 1
    )
    starts_inside = F.when(
        has_unclosed_quote, F.raise_error(F.concat(F.lit("unclosed quote in "), "part"))
    ).otherwise(F.lag("open_if_outside", 1, 0).over(file_window) == 1)
    record_count = F.expr("if(starts_inside, records_if_inside, records_if_outside)")
    start_states = _accumulate_quote_state(splits, file_window).withColumn(
        "starts_inside", starts_inside
    )
    start_states = start_states.withColumn(
        "records_before", _exclusive_running_sum(record_count, file_window)
    )
    record_window = Window.partitionBy(*_FILE_KEY, "records_before")
    is_oversized = (
        F.sum(F.when(record_count == 0, F.col("bytes"))).over(record_window)
        > MAX_RECORD_BYTES
    )
    error = F.raise_error(
        F.concat(F.lit("a quote stays open for too long in "), "part")
    )
    validated_offset = F.when(is_oversized, error).otherwise(F.col("records_before"))
    return start_states.select(
        *_SPLIT_KEY, "starts_inside", validated_offset.alias("records_before")
    )


def _accumulate_quote_state(steps: DataFrame, order: WindowSpec) -> DataFrame:
    """Replace each step's quote state transition with the cumulative transition through that step.

    A step preserves the state, toggles it or resets it to a fixed value. The resulting state is
    the last reset value (or the initial state), inverted once for every subsequent toggle.
    """
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggle_count = F.count_if(F.expr("open_if_outside > open_if_inside")).over(
        running_window
    )
    reset_state = F.expr(
        "if(open_if_outside = open_if_inside, open_if_inside + flips, NULL)"
    )
    return (
        steps.withColumn("flips", toggle_count)
        .withColumn(
            "last_set", F.last(reset_state, ignorenulls=True).over(running_window)
        )
        .withColumns(
            {
                "open_if_outside": F.expr("(coalesce(last_set, 0) + flips) % 2"),
                "open_if_inside": F.expr("(coalesce(last_set, 1) + flips) % 2"),
            }
        )
        .drop("flips", "last_set")
    )


def _exclusive_running_sum(value: Column, order: WindowSpec) -> Column:
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(running_window) - value
