"""Batch and file stream readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from offerloom.settings import StreamSettings
from offerloom.sources.files import HadoopFiles
from offerloom.sources.schemas import get_declared_schema
from offerloom.sources.store import StoredTable


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, so that operators only need to handle null."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.replace(math.nan, None, double_columns) if double_columns else df


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<name>.parquet``, falling back to the stored table ``name``."""
    path = f"{input_dir}/{name}.parquet"
    if HadoopFiles(spark).exists(path):
        return replace_nan_with_null(spark.read.parquet(path))
    stored_table = StoredTable(spark, f"{input_dir}/{name}")
    if not stored_table.exists():
        raise FileNotFoundError(
            f"{input_dir} has neither {name}.parquet nor a stored {name}"
        )
    return replace_nan_with_null(stored_table.read())


def stream_table(
    spark: SparkSession, input_dir: str, name: str, settings: StreamSettings
) -> DataFrame:
    """Stream ``<name>.parquet``, either a single file or a folder that receives new files."""
    path = f"{input_dir}/{name}.parquet"
    fs = HadoopFiles(spark)
    if not fs.exists(path):
        raise FileNotFoundError(f"Nothing to stream at {path}")
    # A file stream source must be a folder or a glob, so a single file is passed as a glob.
    source_path = path if fs.is_folder(path) else f"{input_dir}/{{{name}.parquet}}"
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=settings.files_per_batch, maxFileAge="36500d"
    )
    return replace_nan_with_null(
        reader.schema(get_declared_schema(name)).parquet(source_path)
    )
