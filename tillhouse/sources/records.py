"""Parse the lines of incoming CSV files into records, in parallel and without data loss.

Files are read line by line, so any file can be split across tasks. A line that forms a complete record is
always parsed as one. Only the remaining lines get a second pass: adjacent lines are merged if they form exactly
one complete record, which restores multiline cells. A truncated line therefore never affects other rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tillhouse.scratch import materialize, materialize_as_parquet
from tillhouse.session import create_small_dataframe

# Column holding the raw text of a malformed record (unclosed quote or wrong cell count). Null for valid records.
BROKEN_RECORD = "broken_record"

# Records spanning more lines than this are not reassembled. Their lines are reported as malformed.
MOST_LINES_PER_RECORD = 10_000

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
# A quoted cell runs to its closing quote, an unquoted cell to the next comma. Stray quotes are treated as data.
_CELL_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'
_STRICT_CELL_PATTERN = rf'(?:{_QUOTED_PATTERN}|[^,"]*+)'
_QUOTED_CELL_PARTS_PATTERN = r'\A"((?:[^"]++|"")*+)"([^,]*)'

_LINES_PER_ZONE = 20 * MOST_LINES_PER_RECORD


@dataclass(frozen=True)
class ParseResult:
    """Parsed records (string columns plus :data:`BROKEN_RECORD`) and the header validity of each non-empty file."""

    records: DataFrame
    headed: dict[str, bool]


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each LF-delimited ``line`` with its source ``file`` and the start offset of its input split (``block``)."""
    lines = reader.option("lineSep", "\n").text(path)
    return lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def parse_records(lines: DataFrame, columns: Sequence[str]) -> ParseResult:
    """Parse the output of :func:`read_text_lines` in a single pass.

    Empty lines are skipped. If a file has an invalid header, all of its records are marked as malformed.
    """
    text = without_line_end(col("line"))
    is_complete = _has_cell_count(text, len(columns), _STRICT_CELL_PATTERN) & (
        text != ""
    )
    is_header = lower(replace(text, lit('"'))) == ",".join(columns)
    parsed_df = lines.withColumn("cells", when(is_complete, split_cells(text))).select(
        "file",
        "block",
        monotonically_increasing_id().alias("position"),
        ((col("block") == 0) & is_header).alias("is_header"),
        when(col("cells").isNull(), col("line")).alias("fragment"),
        struct(*cell_values(columns)).alias("record"),
    )
    parsed_df = materialize_as_parquet(parsed_df, "records")
    header_position = F.min(when(col("is_header"), col("position")))
    numbered_df, blocks = add_line_numbers(
        parsed_df, header_position.alias("header"), count("fragment").alias("fragments")
    )

    header_validity = {
        block.file: block.header == block.first for block in blocks if block.block == 0
    }
    has_valid_header = ~col("file").isin(
        [file for file, is_valid in header_validity.items() if not is_valid]
    )
    body_df = numbered_df.where(~has_valid_header | (col("line_no") > 1))
    records_df = body_df.where("fragment IS NULL").select(
        "file", "record.*", lit(None).cast("string").alias(BROKEN_RECORD)
    )
    if any(block.fragments for block in blocks):
        records_df = records_df.union(
            materialize(
                _reassemble_multiline_records(
                    body_df.where("fragment IS NOT NULL"), columns
                )
            )
        )
    malformed_text = coalesce(
        BROKEN_RECORD, when(~has_valid_header, array_join(array(*columns), ",", ""))
    )
    return ParseResult(
        records_df.select(*columns, malformed_text.alias(BROKEN_RECORD)),
        header_validity,
    )


def add_line_numbers(
    lines_df: DataFrame, *agg_exprs: Column
) -> tuple[DataFrame, list[Row]]:
    """Add ``line_no`` to materialized lines whose ``position`` is consecutive within each ``block`` of a ``file``.

    Also returns one row per block with its ``first`` position, its line count (``lines``) and the ``agg_exprs``.
    """
    block_stats_df = lines_df.groupBy("file", "block").agg(
        F.min("position").alias("first"), count("*").alias("lines"), *agg_exprs
    )
    blocks = sorted(block_stats_df.collect())
    offsets = []
    for file, file_blocks in groupby(blocks, attrgetter("file")):
        line_no = 1
        for block in file_blocks:
            offsets.append((file, block.block, line_no - block.first))
            line_no += block.lines
    offsets_df = create_small_dataframe(
        lines_df.sparkSession,
        offsets,
        f"{lines_df.select('file', 'block').schema.toDDL()}, shift bigint",
    )
    numbered_df = lines_df.join(broadcast(offsets_df), ["file", "block"]).withColumn(
        "line_no", expr("position + shift")
    )
    return numbered_df.drop("block", "position", "shift"), blocks


def without_line_end(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def is_well_formed(record: Column, num_cells: int) -> Column:
    """Return whether a record has no unclosed quoted cells and exactly ``num_cells`` cells."""
    return _has_cell_count(record, num_cells, _CELL_PATTERN)


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    quote_aware = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CELL_PATTERN}),")
    )
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def cell_values(columns: Sequence[str]) -> list[Column]:
    """Map the ``cells`` array to named columns by position and unquote the values. Empty cells become null."""

    def unquote_cell(cell: str) -> Column:
        quoted_text, suffix = (
            f"regexp_extract({cell}, r'{_QUOTED_CELL_PARTS_PATTERN}', {group})"
            for group in (1, 2)
        )
        unquoted = f"""IF(startswith({cell}, '"'), replace({quoted_text}, '""', '"') || {suffix}, {cell})"""
        return expr(f"""CASE WHEN {cell} NOT IN ('', '""') THEN {unquoted} END""")

    return [
        unquote_cell(f"get(cells, {index})").alias(name)
        for index, name in enumerate(columns)
    ]


def _has_cell_count(record: Column, num_cells: int, cell_pattern: str) -> Column:
    return record.rlike(rf"\A{cell_pattern}(?:,{cell_pattern}){{{num_cells - 1}}}\z")


def _reassemble_multiline_records(
    fragments_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Reassemble multiline records, which span from one line with an odd quote count to the next such line.

    Each file is processed in overlapping line ranges (zones). A zone emits only the records that start in it.
    """
    overlap = 2 * MOST_LINES_PER_RECORD
    zones = expr(
        f"sequence((line_no - {overlap}) div {_LINES_PER_ZONE}, (line_no + {overlap}) div {_LINES_PER_ZONE})"
    )
    has_odd_quotes = regexp_count("fragment", lit('"')) % 2 == 1
    zoned_df = fragments_df.select(
        "file",
        "line_no",
        "fragment",
        has_odd_quotes.alias("odd"),
        explode(zones).alias("zone"),
    )

    # Gaps and islands: group each line with an odd quote count with the consecutive even-count lines after it.
    line_window = Window.partitionBy("file", "zone").orderBy("line_no")
    group_key = struct(
        count_if("odd").over(line_window),
        col("line_no") - row_number().over(line_window),
    )
    line_groups_df = (
        zoned_df.withColumn("stretch", group_key)
        .groupBy("file", "zone", "stretch")
        .agg(
            F.min("line_no").alias("line_no"),
            sort_array(collect_list(struct("line_no", "fragment")))["fragment"].alias(
                "lines"
            ),
        )
    )
    next_line = lead(struct("line_no", col("lines")[0].alias("line"))).over(line_window)
    merged_text = without_line_end(concat_ws("\n", "lines", "following.line"))
    is_adjacent = col("following.line_no") == col("line_no") + size("lines")
    can_merge = is_adjacent & (size("lines") < MOST_LINES_PER_RECORD)
    can_merge &= _has_cell_count(merged_text, len(columns), _STRICT_CELL_PATTERN)
    flagged_df = (
        line_groups_df.withColumn("following", next_line)
        .withColumn("fits", coalesce(can_merge, lit(False)))
        .withColumn(
            "joins", col("fits") & ~lag("fits", default=False).over(line_window)
        )
        .withColumn("closes", lag("joins", default=False).over(line_window))
    )

    text = col("text")
    record_texts = when(col("joins"), array(merged_text)).otherwise(
        transform("lines", without_line_end)
    )
    return (
        flagged_df.select("*", posexplode(record_texts).alias("nth", "text"))
        .where(
            f"(line_no + nth) div {_LINES_PER_ZONE} = zone AND NOT (closes AND nth = 0) AND text != ''"
        )
        .withColumn("cells", split_cells(text))
        .select(
            "file",
            *cell_values(columns),
            when(~is_well_formed(text, len(columns)), text),
        )
    )
