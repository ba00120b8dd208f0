"""Load data from any source into the warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, when

from crossfoot.folders import Folder
from crossfoot.sinks.files import overwrite_table
from crossfoot.sources.schemas import TABLE_SCHEMAS, Schema


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order. NaN becomes null, and an invalid cast raises an error."""
    float_cols = [
        name
        for name, dtype in df.dtypes
        if name in schema and dtype in ("float", "double")
    ]
    cleaned_df = df.withColumns(
        {name: when(~isnan(name), col(name)) for name in float_cols}
    )
    return cleaned_df.select(*(col(name).cast(dtype) for name, dtype in schema.items()))


def load_table(
    df: DataFrame,
    data_dir: str,
    name: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite a warehouse table with ``df``. ``column_mapping`` maps source column names to the table's."""
    table_df = conform_to_schema(
        df.withColumnsRenamed(dict(column_mapping or {})), TABLE_SCHEMAS[name]
    )
    return overwrite_table(
        table_df, Folder(df.sparkSession, str(data_dir)), f"{name}.parquet"
    )
