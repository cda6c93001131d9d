"""Read the registry, bureau, log and catalogue CSV exports with their declared schemas."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    from_csv,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from offerloom.runtime import create_small_df
from offerloom.sources.csv_records import CsvLines
from offerloom.sources.files import HadoopFiles
from offerloom.sources.schemas import (
    BUREAU,
    CATALOGUE,
    LOG,
    REGISTRY,
    get_declared_schema,
)
from offerloom.sources.store import CSV_OPTIONS
from offerloom.sources.tables import replace_nan_with_null
from offerloom.sources.validation import require_columns

logger = logging.getLogger(__name__)

# A file up to this size is read by one task; larger ones are split into records first.
MAX_UNSPLIT_BYTES = 2**28

# For each export, the columns in which nulls trigger a warning.
REQUIRED_COLUMNS = {
    REGISTRY: ("record_no", "sme_id", "country", "sector", "annual_revenue_usd"),
    BUREAU: ("bureau_id", "sme_id", "pull_date"),
    LOG: (
        "interaction_id",
        "sme_id",
        "product_id",
        "interaction_type",
        "interaction_date",
    ),
    CATALOGUE: ("product_id", "product_name", "category", "risk_level"),
}


def read_exports(
    spark: SparkSession, input_dir: str, fallback_products: Sequence[Sequence]
) -> dict[str, DataFrame]:
    """Read all four ``<table>.csv`` exports up front, so that a missing one is detected early."""
    exports = {}
    for name in REQUIRED_COLUMNS:
        path = f"{input_dir}/{name}.csv"
        if HadoopFiles(spark).exists(path):
            exports[name] = read_export(spark, path, name)
        elif name == CATALOGUE:
            logger.warning(
                "No catalogue export at %s; using the configured products", path
            )
            exports[name] = build_fallback_catalogue(spark, fallback_products)
        else:
            raise FileNotFoundError(f"The {name} export is missing: {path}")
    return exports


def read_export(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a CSV file, or a folder of them, with the table's declared schema.

    Columns are matched by name and extra ones are ignored. A value that cannot be cast to its
    type fails the job. A large uncompressed file is read in parallel, unless it has quotes inside
    unquoted fields, which make record boundaries ambiguous.
    """
    schema = get_declared_schema(table_name)
    header_df = spark.read.options(**CSV_OPTIONS).csv(path)
    require_columns(header_df, schema.names, table_name)
    # Exporters write integers as 4.0 when a column has nulls, so those are read as strings.
    read_types = {
        f.name: f.dataType for f in schema if not isinstance(f.dataType, IntegralType)
    }
    layout = StructType(
        [StructField(c, read_types.get(c, StringType())) for c in header_df.columns]
    )
    df = _parse_records(spark, path, layout)
    return replace_nan_with_null(
        df.select([_cast_field(field).alias(field.name) for field in schema])
    )


def _parse_records(spark: SparkSession, path: str, layout: StructType) -> DataFrame:
    """Return the source ``file`` and parsed ``fields`` struct of every record."""
    options = {**CSV_OPTIONS, "mode": "FAILFAST"}
    if _needs_custom_splitting(spark, path):
        lines = CsvLines.read(spark, path)
        if lines.are_standard():
            fields = from_csv("record", layout.toDDL(), options)
            return lines.records().select("file", fields.alias("fields"))
        logger.warning(
            "%s is not standard CSV, so each of its files is read by one task", path
        )
    df = spark.read.options(**options, enforceSchema="false").csv(path, layout)
    return df.select(
        col("_metadata.file_path").alias("file"), struct("*").alias("fields")
    )


def _needs_custom_splitting(spark: SparkSession, path: str) -> bool:
    """Return whether the input has a large file or uses CRLF line endings.

    Spark's multiline reader does not split files, and drops the CR of a quoted CRLF when lines
    end in CRLF.
    """
    file_sizes = spark.read.format("binaryFile").load(path).select("length")
    if not file_sizes.filter(col("length") > MAX_UNSPLIT_BYTES).isEmpty():
        return True
    return spark.read.text(path, lineSep="\n").first().value.endswith("\r")


def _cast_field(field: StructField) -> Column:
    value = col("fields")[field.name]
    if field.dataType == StringType():
        return nullif(value, lit(""))
    if isinstance(field.dataType, IntegralType):
        int_value = regexp_replace(value, r"\.0$", "").try_cast(field.dataType)
        error_template = f"{field.name} is not a whole number: %s in %s"
        cast_error = raise_error(format_string(error_template, value, "file"))
        return when(~value.isin("", "NaN"), coalesce(int_value, cast_error))
    return value


def build_fallback_catalogue(
    spark: SparkSession, products: Sequence[Sequence]
) -> DataFrame:
    """Build a catalogue of the configured products, all active and requiring only minimum revenue."""
    products_df = create_small_df(
        spark,
        products,
        "product_id bigint, product_name string, category string, risk_level string,"
        " min_revenue_usd int",
    )
    catalogue_df = products_df.withColumns(
        {
            "product_code": col("product_id").cast("string"),
            "requires_collateral": lit(False),
            "requires_bank_account": lit(False),
            "is_active": lit(True),
        }
    )
    return catalogue_df.to(get_declared_schema(CATALOGUE))
