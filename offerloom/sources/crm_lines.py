"""Parse raw lines from CRM file drops into typed events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    substring,
    when,
)
from pyspark.sql.types import StructField

from offerloom.operators.ranking import first_row_per_key
from offerloom.sources.schemas import EVENT_COLUMNS, LOG, get_declared_schema

EXPORTED_COLUMNS = ("interaction_id", *EVENT_COLUMNS)
REQUIRED_COLUMNS = ("interaction_id", "interaction_type")
HEADER_PREFIX = "interaction_id,"

# Possessive quantifiers prevent backtracking, so matching stays linear on long free-text fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Accepted text format for each type; the capture group is the part that is cast.
_TYPE_PATTERNS = {
    "bigint": r"([+-]?[0-9]+)",
    "int": r"([+-]?[0-9]+)(?:\.0)?",
    "double": r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,2})?)",
    "date": r"([0-9]{4}-[0-9]{2}-[0-9]{2})",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed fields, a ``status`` (skipped, bad or good) and a ``reason`` if bad.

    Spark's CSV functions trim numbers, repair stray quotes and do not report which field failed,
    so fields are split and validated with regular expressions.
    """
    schema = get_declared_schema(LOG)
    line = col("line_text")
    split_df = lines.withColumn(
        "fields",
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )
    unquoted_df = split_df.withColumns(
        {
            f"{name}_text": _unquote_field(get("fields", i))
            for i, name in enumerate(EXPORTED_COLUMNS)
        }
    )
    typed_df = unquoted_df.withColumns(
        {
            name: _cast_field(col(f"{name}_text"), schema[name])
            for name in EXPORTED_COLUMNS
        }
    )
    is_skipped = (line == "") | line.startswith(HEADER_PREFIX)
    status = when(is_skipped, "skipped").when(isnull("reason"), "good").otherwise("bad")
    return typed_df.withColumn(
        "reason", when(~is_skipped, _first_parse_error(line))
    ).select(
        "file_name",
        "line_id",
        status.alias("status"),
        "reason",
        when(isnotnull("reason"), line).alias("line_text"),
        *EXPORTED_COLUMNS,
    )


def get_bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their source and failure reason."""
    bad_df = parsed_df.filter(col("status") == "bad")
    return bad_df.select("file_name", "line_id", "reason", "line_text")


def get_good_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the typed fields of every valid line, including superseded ones."""
    return parsed_df.filter(col("status") == "good").select(
        *EXPORTED_COLUMNS, "line_id"
    )


def get_latest_events(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate by ``interaction_id``, keeping the latest valid line."""
    return first_row_per_key(
        get_good_lines(parsed_df), ["interaction_id"], [desc("line_id")]
    )


def count_lines_by_status(parsed_df: DataFrame) -> DataFrame:
    """Return one row of skipped, bad, superseded and returned counts, which sum to the total."""
    is_good = col("status") == "good"
    n_events = count_distinct(when(is_good, col("interaction_id")))
    return parsed_df.agg(
        count_if(col("status") == "skipped").alias("skipped"),
        count_if(col("status") == "bad").alias("bad"),
        (count_if(is_good) - n_events).alias("superseded"),
        n_events.alias("returned"),
    )


def _unquote_field(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    text = when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
    return when(~field.isin("", '""', "NaN", '"NaN"'), text.otherwise(field))


def _cast_field(text: Column, field: StructField) -> Column:
    pattern = _TYPE_PATTERNS.get(field.dataType.simpleString())
    if pattern is None:
        return text
    matched_text = nullif(regexp_extract(text, rf"\A{pattern}\z", 1), lit(""))
    return matched_text.try_cast(field.dataType)


def _first_parse_error(line: Column) -> Column:
    error = when(
        ~line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        "malformed quoting",
    )
    error = error.when(
        size("fields") != len(EXPORTED_COLUMNS), "wrong number of fields"
    )
    for name in REQUIRED_COLUMNS:
        error = error.when(isnull(f"{name}_text"), f"missing {name}")
    for name in EXPORTED_COLUMNS:
        error = error.when(isnotnull(f"{name}_text") & isnull(name), f"invalid {name}")
    return error
