"""Parse CSV files stored in a string column, where each file has its own header.

Spark's CSV reader applies one column order to every file it reads. Column order here varies by
source, so lines and fields are split with column expressions and selected by header name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    ltrim,
    map_from_arrays,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    transform,
    when,
)

# A field may start with quoted sections, in which commas and newlines are not delimiters.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\n]*+'
_LINE_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\n"


def csv_lines(text: Column) -> Column:
    """Split CSV text into non-empty lines, header first. Null text yields an empty array."""
    lines = regexp_extract_all(_normalize_text(text), lit(_LINE_PATTERN))
    return array_remove(array_remove(lines, ""), "\r")


def csv_header(text: Column) -> Column:
    """Return the column names in the header without parsing the remaining lines."""
    return _split_fields(
        regexp_extract(_normalize_text(text), rf"\A(?:\r?\n)*+{_LINE_PATTERN}", 1)
    )


def csv_record_count(text: Column) -> Column:
    return greatest(array_size(csv_lines(text)) - 1, lit(0)).cast("bigint")


def parse_csv_records(
    files_df: DataFrame,
    text_column: str,
    fields: Sequence[str],
    keep_others: bool = False,
) -> DataFrame:
    """Explode each file into records with a zero-based ``position`` and ``fields`` as strings.

    A field is null if it is empty, missing from the header or past the end of a short line. For
    duplicate header names, the first occurrence is used. With ``keep_others``, the
    ``other_fields`` map contains all remaining non-empty fields, sorted by name. Lines are
    rebalanced across partitions before splitting to avoid skew from one very large file.
    """

    def get_header_index(name: Column) -> Column:
        return array_position("header", name).cast("int") - 1

    passthrough_columns = [name for name in files_df.columns if name != text_column]
    requested_fields = lit(list(fields))
    other_fields = sort_array(array_except("header", requested_fields))
    field_exprs = [
        f"nullif(get(cells, places[{i}]), '') AS `{name}`"
        for i, name in enumerate(fields)
    ]
    if keep_others:
        other_cells_expr = (
            "transform_values(other_places, (name, place) -> get(cells, place))"
        )
        field_exprs.append(
            f"map_filter({other_cells_expr}, (name, cell) -> cell != '') AS other_fields"
        )
    return (
        files_df.select(
            *passthrough_columns, csv_lines(col(text_column)).alias("lines")
        )
        .withColumn("header", _split_fields(get("lines", 0)))
        .withColumn("places", transform(requested_fields, get_header_index))
        .withColumn(
            "other_places",
            map_from_arrays(other_fields, transform(other_fields, get_header_index)),
        )
        .select("*", posexplode_outer("lines").alias("number", "line"))
        .drop("lines", "header")
        .filter(col("number") > 0)
        .hint("rebalance")
        .withColumn("cells", _split_fields(col("line")))
        .selectExpr(
            *passthrough_columns, "CAST(number - 1 AS bigint) AS position", *field_exprs
        )
    )


def _normalize_text(text: Column) -> Column:
    return concat_ws("", ltrim(text, lit("\N{BYTE ORDER MARK}")), lit("\n"))


def _split_fields(line: Column) -> Column:
    line = rtrim(line, lit("\r"))
    quoted_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(line.contains('"'), transform(quoted_cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(regexp_replace(cell, r'^"|"\z', ""), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)
