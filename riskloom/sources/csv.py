"""Read CSV files with headers using a declared schema, without dropping records or inferring types."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom.errors import InputError
from riskloom.runtime import materialize
from riskloom.sources.schemas import TABLE_SCHEMAS
from riskloom.sources.tables import require_columns, write_tables

# RFC 4180: quotes are doubled, quoted fields may span lines, and spaces are part of a value.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRONG_FIELD_COUNT = "(number of fields)"

_CORRUPT_RECORD_COLUMN = "_broken_line"
_HEADER_MISMATCH = "CSV header"


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the declared columns of ``table``, plus ``unparsed_columns`` and, for malformed records, the ``raw_line``.

    Fields that cannot be cast to their declared type become null. Columns may come in any order and extra ones are
    ignored, but all files must have the same header. The files are parsed once, and the result is materialized.
    """
    try:
        header_schema = spark.read.options(**DIALECT).csv(path).schema
    except AnalysisException as error:
        raise InputError(f"missing input: no {table} data at {path}") from error
    field_names = list(header_schema.fieldNames())
    require_columns(field_names, table, path)
    raw_df = spark.read.options(**DIALECT).csv(
        path,
        header_schema.add(_CORRUPT_RECORD_COLUMN, StringType()),
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )

    string_columns = {
        name: F.nullif(F.col(name), F.lit("")) for name in TABLE_SCHEMAS[table]
    }
    typed_columns = {
        name: string_columns[name].try_cast(data_type)
        for name, data_type in TABLE_SCHEMAS[table].items()
    }
    cast_failures = [
        F.when(string_columns[name].isNotNull() & typed_columns[name].isNull(), name)
        for name in typed_columns
    ]
    unparsed_columns = F.array_compact(
        F.array(
            *cast_failures,
            F.when(F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), WRONG_FIELD_COUNT),
        )
    )
    raw_line = F.coalesce(
        _CORRUPT_RECORD_COLUMN,
        F.to_csv(F.struct(*[raw_df[i] for i in range(len(field_names))]), DIALECT),
    )
    parsed_df = raw_df.select(
        *[column.alias(name) for name, column in typed_columns.items()],
        unparsed_columns.alias("unparsed_columns"),
        F.when(F.array_size(unparsed_columns) > 0, raw_line).alias("raw_line"),
    )
    try:
        return materialize(parsed_df)
    except (Py4JJavaError, PySparkException) as error:
        if _HEADER_MISMATCH in str(error):
            raise InputError(
                f"missing columns: the files in {path} do not all have the same header"
            ) from error
        raise


def ingest_csv(
    spark: SparkSession, path: str, table: str, output_dir: str
) -> DataFrame:
    """Load valid CSV records into ``<table>.parquet`` and malformed records into ``<table>_quarantine``.

    Returns all written rows with a ``load_status`` of LOADED or QUARANTINED. The source files are not modified.
    """
    parsed_df = read_csv(spark, path, table)
    is_valid = F.array_size("unparsed_columns") == 0
    outputs = {
        f"{table}.parquet": parsed_df.filter(is_valid).select(*TABLE_SCHEMAS[table]),
        f"{table}_quarantine": parsed_df.filter(~is_valid),
    }
    loaded_df, quarantined_df = (
        written_df.select(*TABLE_SCHEMAS[table], F.lit(status).alias("load_status"))
        for written_df, status in zip(
            write_tables(output_dir, outputs).values(), ("LOADED", "QUARANTINED")
        )
    )
    return loaded_df.unionByName(quarantined_df)
