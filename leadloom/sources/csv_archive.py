"""Read archived ad history CSV files, each of which has its own header.

Spark's CSV reader applies one column order to all files and cannot report the raw text of a line with
an unclosed quote, so the contents are split into lines and cells with SQL expressions instead. A line here
means one CSV record, which may contain line breaks inside quotes.
"""

from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.functions.parsing import parse_archive_value
from leadloom.functions.sql import literal, aliased_columns, struct
from leadloom.operators.groups import (
    RegularGroups,
    apply_by_group,
    add_row_number,
    running_max,
    running_sum,
)
from leadloom.operators.joins import broadcast_if_small, null_safe_join
from leadloom.session import checkpoint_to_parquet, repartition_for_parsing
from leadloom.sources.pages import with_pushdown_barrier

FILE_COLUMNS = ("file_id", "project_name", "platform")
LINE_COLUMNS = schemas.omit(schemas.AD_DAY_SCHEMA, *FILE_COLUMNS)

# A quote is special only at the start of a cell. An unclosed quote extends to the end of the file.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\n]*+'
_LINE_PATTERN = rf"(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)\n?"
_UNCLOSED_CELL_PATTERN = rf'\A"{_QUOTED_TEXT_PATTERN}\z'
_UNCLOSED_LINE_PATTERN = rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'


def split_file_contents(files: DataFrame) -> DataFrame:
    """Split each row's ``content`` (a whole file) into data lines for ``parse_archive_cells``."""
    lines_expr = f"array_remove(array_remove(regexp_extract_all(content, r'{_LINE_PATTERN}'), ''), '\\r')"
    return (
        _with_header_layout(
            repartition_for_parsing(files).selectExpr(
                *FILE_COLUMNS, f"{lines_expr} AS lines"
            ),
            "get(lines, 0)",
        )
        .selectExpr(
            *FILE_COLUMNS,
            "width",
            "places",
            "posexplode_outer(lines) AS (line_no, line)",
        )
        .filter("line_no > 0")
    )


def read_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the data lines of ``<root>/<project name>/<platform>/*.csv`` for ``parse_archive_cells``.

    Files are numbered in order of their path relative to ``root``. They are read as splittable text, so large
    files are distributed across tasks.
    """
    path_glob = f"{root}/*/*/*.csv"
    name_expr = "slice(split(url_decode(replace(_metadata.file_path, '+', '%2B')), '/'), -3, 3) AS name"
    names_df = (
        spark.read.format("binaryFile")
        .load(path_glob)
        .selectExpr(name_expr, "true AS is_listed")
    )
    files = broadcast_if_small(
        checkpoint_to_parquet(
            add_row_number(names_df, ["is_listed"], ["name"], "file_id")
        )
    )
    text_df = spark.read.text(path_glob, lineSep="\n").selectExpr(
        name_expr,
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        "value",
    )
    physical_lines_df = checkpoint_to_parquet(
        text_df.join(files, "name").select("file_id", "place", "value")
    )
    lines_df = checkpoint_to_parquet(
        apply_by_group(physical_lines_df, ["file_id"], _merge_multiline_records)
    )
    headers_df = _with_header_layout(lines_df.filter("line_no = 0"), "line").join(
        files, "file_id"
    )
    file_metadata_df = headers_df.selectExpr(
        "file_id", "name[0] AS project_name", "name[1] AS platform", "width", "places"
    )
    return null_safe_join(lines_df.filter("line_no > 0"), file_metadata_df, ["file_id"])


def _merge_multiline_records(pieces: DataFrame, files: RegularGroups) -> DataFrame:
    """Merge physical lines (``pieces``) that are split inside quotes, and number the resulting CSV records.

    Each physical line either toggles the in-quote state, preserves it, or resets it to a fixed value. The
    state after a line therefore follows from the last reset and the parity of the toggles since then.
    """
    quote_flags_df = pieces.selectExpr(
        "*",
        f"value RLIKE r'{_UNCLOSED_LINE_PATTERN}' AS opens",
        f"""concat('"', value) RLIKE r'{_UNCLOSED_LINE_PATTERN}' AS keeps_open""",
    )
    toggle_counts_df = files.scan(
        quote_flags_df, ["place"], flips=running_sum("int(opens AND NOT keeps_open)")
    )
    reset_expr = (
        "IF(opens = keeps_open, struct(place, flips + int(opens) AS parity), NULL)"
    )
    quote_states_df = files.scan(
        toggle_counts_df, ["place"], settled=running_max(reset_expr)
    )
    line_ends_df = quote_states_df.selectExpr(
        "*", "1 - (flips + coalesce(settled.parity, 0)) % 2 AS ends_line"
    )
    numbered_df = files.scan(
        line_ends_df.filter("ends_line = 0 OR value NOT IN ('', '\\r')"),
        ["place"],
        ended=running_sum("ends_line"),
    )
    return numbered_df.groupBy(
        "file_id", *aliased_columns(line_no="int(ended - ends_line)")
    ).agg(
        *aliased_columns(
            line="array_join(sort_array(collect_list(struct(place, value))).value, '\\n')"
        )
    )


def _with_header_layout(files: DataFrame, header_line: str) -> DataFrame:
    """Add the header's column count (``width``) and the index of each history column in it (``places``)."""
    cells_expr = _split_cells(
        _strip_carriage_return(f"trim(LEADING '\\uFEFF' FROM {header_line})")
    )
    indexes_struct = struct(
        *(
            f"CAST(array_position(header, {literal(name)}) AS INT) - 1 AS {name}"
            for name in LINE_COLUMNS
        )
    )
    with_header_df = files.selectExpr(
        "*", f"transform({cells_expr}, cell -> {_unquote('cell')}) AS header"
    )
    return with_header_df.selectExpr(
        *files.columns, "size(header) AS width", f"{indexes_struct} AS places"
    )


def _split_cells(line: str) -> str:
    return f"regexp_extract_all(concat(',', {line}), r',({_CELL_PATTERN})')"


def _strip_carriage_return(line: str) -> str:
    return f"IF(endswith({line}, '\\r'), left({line}, length({line}) - 1), {line})"


def _unquote(cell: str) -> str:
    unquoted_expr = (
        rf"""regexp_replace({cell}, r'\A"({_QUOTED_TEXT_PATTERN})"', '$1')"""
    )
    return (
        f"""IF(startswith({cell}, '"'), replace({unquoted_expr}, '""', '"'), {cell})"""
    )


def parse_archive_cells(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into the history columns as strings, matched by header name.

    Includes ``line_no`` (the header is 0), the ``raw`` line, and a reject ``reason``: ``open_quote`` for an unclosed
    quote, or ``cell_count`` if the cell count differs from the header's. Blank lines are skipped; empty cells are null.
    """
    reason_expr = f"""CASE
        WHEN element_at(cells, -1) RLIKE r'{_UNCLOSED_CELL_PATTERN}' THEN 'open_quote'
        WHEN size(cells) != width THEN 'cell_count' END"""
    cell_exprs = (
        f"nullif({_unquote(f'get(cells, places.{name})')}, '') AS {name}"
        for name in LINE_COLUMNS
    )
    return (
        lines_df.selectExpr("*", f"{_strip_carriage_return('line')} AS raw")
        .selectExpr("*", f"{_split_cells('raw')} AS cells")
        .selectExpr(
            *FILE_COLUMNS,
            "line_no",
            "raw",
            with_pushdown_barrier(struct(f"{reason_expr} AS reason", *cell_exprs)),
        )
    )


def parse_archive_lines(lines_df: DataFrame, extra_reason: str = "NULL") -> DataFrame:
    """Cast ``parse_archive_cells`` output to the schema's types. An unparseable cell gives the reason ``bad_value``."""
    typed_struct = struct(
        *(
            f"{parse_archive_value(name, data_type)} AS {name}"
            for name, data_type in LINE_COLUMNS.items()
        )
    )
    is_invalid = " OR ".join(
        f"({name} IS NOT NULL AND typed.{name} IS NULL)" for name in LINE_COLUMNS
    )
    reason_expr = (
        f"coalesce(reason, IF({is_invalid}, 'bad_value', NULL), {extra_reason})"
    )
    return (
        parse_archive_cells(lines_df)
        .selectExpr("*", f"explode(array({typed_struct})) AS typed")
        .selectExpr(
            *FILE_COLUMNS, "line_no", "typed.*", f"{reason_expr} AS reason", "raw"
        )
        .selectExpr("* EXCEPT (raw)", "IF(reason IS NULL, NULL, raw) AS raw")
    )
