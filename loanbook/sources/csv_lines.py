"""Line-by-line parsing of possibly malformed CSV, so that every line is accounted for.

Spark's CSV parser tolerates stray quotes and malformed numbers, so a misparsed line would be
loaded silently. These expressions accept only RFC 4180 syntax and plain decimal numbers.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

from loanbook.schemas import Table
from loanbook.sources.csv_files import NULL_TOKENS

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
LINE_PATTERN = rf"^(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
NUMBER_PATTERN = r"^-?[0-9]{1,9}(?:\.[0-9]+)?\z"

LINEAGE_COLUMNS = ("line_id", "file_name", "line_no", "line")


def is_rejected() -> Column:
    return F.col("reject_reason").isNotNull()


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each of the table's data lines into lineage columns, fields and `reject_reason`.

    Headers and blank lines are skipped. The reason is 'shape' for invalid quoting or a wrong field
    count, 'number' for a malformed number, and null otherwise. Rejected lines have null fields.
    """
    line = F.col("line")
    fields = F.col("fields")
    reason = F.col("reject_reason")
    is_data_line = (
        (F.col("table_name") == table.name) & (F.col("line_no") > 1) & (line != "")
    )
    string_cols = [
        _unquote_field(F.get(fields, index)).alias(name)
        for index, name in enumerate(table.fields)
    ]
    has_invalid_number = reduce(
        or_, (~F.col(name).rlike(NUMBER_PATTERN) for name in table.numeric_fields)
    )
    reason_expr = F.when(~F.col("fits"), "shape").when(has_invalid_number, "number")
    typed_cols = [
        F.when(reason.isNull(), _cast_field(F.col(name), data_type)).alias(name)
        for name, data_type in table.types.items()
    ]
    return (
        lines.filter(is_data_line)
        .select(*LINEAGE_COLUMNS, _split_fields(line).alias("fields"))
        .select(
            *LINEAGE_COLUMNS,
            F.array_size(fields).eqNullSafe(len(string_cols)).alias("fits"),
            *string_cols,
        )
        .withColumn("reject_reason", reason_expr)
        .select(*LINEAGE_COLUMNS, *typed_cols, reason)
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is invalid."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(LINE_PATTERN), quoted_fields
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_null_token = field.isin(*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS))
    return (
        F.when(is_null_token, None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    return (
        F.substring_index(raw_value, ".", 1)
        if data_type == IntegerType()
        else raw_value
    ).try_cast(data_type)
