"""Readers for the billing system's full exports of the six dimensions, in Parquet, CSV and JSON.

Columns are resolved by name, as either ``IdOnPSX`` or ``id_on_psx``. A missing column or an
unparseable value fails the load, so that a bad export never overwrites a valid dimension.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from switchtally.functions.time_parsing import parse_report_time
from switchtally.sources.extracts import SCHEMAS

# The file name of each dimension's billing system export.
EXPORT_FILES = {
    "accounts": "client.parquet",
    "subscribers": "subscribers.csv",
    "companies": "company.parquet",
    "persons": "physical.parquet",
    "tariff_plans": "plan.json",
    "switch_attrs": "psxattrs.csv",
}


def _resolve_column_names(
    declared: StructType, file_columns: Sequence[str], path: str
) -> list[str]:
    """Return each declared column's name in ``file_columns``, ignoring case and underscores."""

    def normalize(name: str) -> str:
        return name.replace("_", "").lower()

    column_lookup = {normalize(column): column for column in file_columns}
    missing = [name for name in declared.names if normalize(name) not in column_lookup]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return [column_lookup[normalize(name)] for name in declared.names]


def _cast_to_schema(
    df: DataFrame, source_columns: Sequence[str], declared: StructType
) -> DataFrame:
    """Rename and cast the string columns ``source_columns`` to match the declared schema."""

    def cast_field(field: StructField) -> Column:
        raw_value = F.col(field.name)
        is_timestamp = isinstance(field.dataType, TimestampType)
        value = (
            parse_report_time(field.name)
            if is_timestamp
            else raw_value.try_cast(field.dataType)
        )
        parse_error = F.raise_error(
            F.concat(F.lit(f"unreadable {field.name} in export: "), raw_value)
        )
        return F.when(raw_value.isNotNull(), F.coalesce(value, parse_error)).alias(
            field.name
        )

    return (
        df.select(*source_columns)
        .toDF(*declared.names)
        .select(*map(cast_field, declared))
    )


def read_parquet_export(
    spark: SparkSession, path: str, declared: StructType
) -> DataFrame:
    source_columns = _resolve_column_names(
        declared, spark.read.parquet(path).columns, path
    )
    source_fields = [
        StructField(column, field.dataType)
        for column, field in zip(source_columns, declared)
    ]
    return (
        spark.read.schema(StructType(source_fields)).parquet(path).toDF(*declared.names)
    )


def read_csv_export(
    spark: SparkSession, path: str, declared: StructType, multi_line: bool = True
) -> DataFrame:
    """Read a CSV export with a header row.

    Disable ``multi_line`` if no value contains a line break; this makes large files splittable.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', multiLine=multi_line
    )
    return _cast_to_schema(
        raw_df, _resolve_column_names(declared, raw_df.columns, path), declared
    )


def read_json_export(
    spark: SparkSession, path: str, declared: StructType, multi_line: bool = False
) -> DataFrame:
    """Read JSON Lines or, with ``multi_line``, one JSON array of objects per file.

    JSON has no header, so fields must use their PascalCase export names, such as ``CreatedAt``.
    """
    source_columns = [name.title().replace("_", "") for name in declared.names]
    string_schema = StructType(
        [StructField(column, StringType()) for column in source_columns]
    )
    raw_df = spark.read.json(path, string_schema, mode="FAILFAST", multiLine=multi_line)
    return _cast_to_schema(raw_df, source_columns, declared)


_READERS = {
    "parquet": read_parquet_export,
    "csv": read_csv_export,
    "json": read_json_export,
}


def read_export(
    spark: SparkSession, dimension: str, path: str, **options: bool
) -> DataFrame:
    """Read a dimension's export from a file or directory, using that dimension's file format."""
    declared = StructType.fromDDL(SCHEMAS[dimension])
    reader = _READERS[EXPORT_FILES[dimension].rpartition(".")[2]]
    key = declared.names[0]
    non_null_key = F.coalesce(
        key, F.raise_error(F.lit(f"a row of {path} has no {key}"))
    )
    return reader(spark, path, declared, **options).withColumn(key, non_null_key)
