"""Reassembly of CSV records from numbered lines read in parallel.

A conventional multi-line CSV reader needs a single task per file, and one stray quote makes it consume the
rest of the file. Here, a line that is a complete record is never merged with another. Among the remaining
lines, one with an odd number of quotes opens a record and the next such line closes it, provided the merged
text is correctly quoted and has the expected field count. A stray quote therefore invalidates only its own line.
The limitation is that a quoted field must not contain a line that is itself a complete record.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    element_at,
    explode,
    expr,
    lag,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from rxspark.functions.rows import explode_rows
from rxspark.functions.text import csv_fields
from rxspark.runtime import checkpoint

# A quote that is not closed within this many lines is treated as a stray quote.
MAX_RECORD_LINES = 10_000

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\n]*+)'
_RECORD_START_PATTERN = rf'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_RECORD_END_PATTERN = rf'^{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z'
_VALID_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def parse_csv_records(lines: DataFrame, max_lines: int = MAX_RECORD_LINES) -> DataFrame:
    """Parse lines into records with unquoted `fields` and, for invalid records, a rejection `reason`.

    `lines` must have `line_no`, `line` (with any carriage return preserved) and non-null file metadata columns,
    including `width` (the expected field count) and `multi_line` (whether records may span lines). Each record
    has the `line_no` of its first line and its full text in `line`. The `reason` is 'field_count' or 'stray_quote'.
    """
    # Rebalance so that downstream stages do not inherit many small partitions from a scan of small files.
    lines = checkpoint(lines.withColumn("line", strip_bom()).hint("rebalance"))
    is_fragment = col("multi_line") & (
        _has_unbalanced_quotes() | (size(csv_fields("line")) != col("width"))
    )
    if not lines.filter(col("multi_line") & _has_unbalanced_quotes()).isEmpty():
        lines = lines.filter(~is_fragment).unionByName(
            checkpoint(_merge_fragments(lines.filter(is_fragment), max_lines))
        )
    return parse_single_line_records(
        lines.withColumn("line", regexp_replace("line", r"\r\z", ""))
    )


def parse_single_line_records(lines: DataFrame) -> DataFrame:
    """Parse each line as one record, adding `fields` and a rejection `reason`. Requires a `width` column."""
    reason = when(size("fields") != col("width"), "field_count")
    split_df = lines.select("*", explode_rows([{"fields": csv_fields("line")}]))
    return split_df.withColumn(
        "reason",
        reason.when(
            _has_unbalanced_quotes() & col("line").rlike(_RECORD_START_PATTERN),
            "stray_quote",
        ),
    )


def strip_bom() -> Column:
    """Return `line` with any byte order mark removed from the first line of the file."""
    return when(col("line_no") == 1, ltrim("line", lit("\N{BOM}"))).otherwise(
        col("line")
    )


def _has_unbalanced_quotes() -> Column:
    return (octet_length("line") - octet_length(replace("line", lit('"')))) % 2 == 1


def _merge_fragments(fragments: DataFrame, max_lines: int) -> DataFrame:
    """Merge fragments that form valid multi-line records, leaving the rest unchanged."""
    file_cols = [name for name in fragments.columns if name not in ("line_no", "line")]
    records = checkpoint(
        _drop_overlapping_spans(
            _find_record_spans(fragments, file_cols, max_lines), file_cols
        )
    )
    merged_lines = records.select(
        *file_cols, explode(sequence("line_no", "last_no")).alias("line_no")
    )
    return fragments.join(
        merged_lines, [*file_cols, "line_no"], "left_anti"
    ).unionByName(records.select(fragments.columns))


def _find_record_spans(
    fragments: DataFrame, file_cols: list[str], max_lines: int
) -> DataFrame:
    """Find the spans from one line with unbalanced quotes to the next that form valid records.

    Each file is searched in blocks that also include the next block's lines, so a window partition
    holds at most two blocks.
    """
    block_id = expr(f"line_no div {max_lines}")
    preceding_window = (
        Window.partitionBy(*file_cols, "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_line = struct("line_no", "line")
    return (
        fragments.withColumn("block", explode(array(block_id, block_id - 1)))
        .withColumn(
            "opener",
            F.max(when(_has_unbalanced_quotes(), numbered_line)).over(preceding_window),
        )
        .filter(
            f"opener.line_no div {max_lines} = block AND line_no - opener.line_no < {max_lines}"
        )
        .groupBy(*file_cols, "block", "opener")
        .agg(
            sort_array(collect_list(numbered_line))["line"].alias("rest"),
            F.max("line_no").alias("last_no"),
        )
        .filter("size(rest) = last_no - opener.line_no")
        .select(
            *file_cols,
            "opener.line_no",
            "last_no",
            concat_ws("\n", "opener.line", "rest").alias("line"),
            (
                col("opener.line").rlike(_RECORD_END_PATTERN)
                | element_at("rest", -1).rlike(_RECORD_START_PATTERN)
            ).alias("may_overlap"),
        )
        .filter(
            col("line").rlike(_VALID_RECORD_PATTERN)
            & (size(csv_fields("line")) == col("width"))
        )
    )


def _drop_overlapping_spans(spans: DataFrame, file_cols: list[str]) -> DataFrame:
    """Keep the earlier span when a line could close one record or open the next, as a sequential reader would."""
    span_window = Window.partitionBy(
        *file_cols, expr("if(may_overlap, 0, line_no)")
    ).orderBy("line_no")
    return (
        spans.withColumns(
            {
                "place": row_number().over(span_window),
                "taken_until": lag("last_no").over(span_window),
            }
        )
        .withColumn(
            "chain_start",
            F.max(expr("if(line_no <=> taken_until, NULL, place)")).over(span_window),
        )
        .filter("(place - chain_start) % 2 = 0")
    )
