"""Reading the hospital source tables.

Each table is one Parquet dataset named after the table inside a source
folder (a single file or a directory of files). Reports read the stored rows
as they are; ``load_source_tables`` is the job that casts them to declared
schemas, turns empty text into null and writes normalised copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

D2 = T.DecimalType(18, 2)
D3 = T.DecimalType(18, 3)
TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
I = T.IntegerType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schemas of the source tables.
SCHEMAS: dict[str, T.StructType] = {
    "service_lines": _schema(
        ("line_id", L), ("service_ts", TS), ("visit_id", L), ("patient_code", S), ("patient_type", S),
        ("patient_class_id", I), ("payer_id", I), ("performer_id", L), ("referrer_id", L),
        ("service_group", S), ("service_code", S), ("service_name", S), ("department_id", I),
        ("department_name", S), ("quantity", D3), ("patient_amount", D2), ("payer_amount", D2),
        ("payment_status", S)),
    "visits": _schema(
        ("visit_id", L), ("patient_code", S), ("registered_ts", TS), ("patient_type", S),
        ("patient_class_id", I), ("payer_id", I)),
    "staff": _schema(
        ("staff_id", L), ("staff_code", S), ("first_name", S), ("last_name", S), ("specialty_id", I)),
    "specialties": _schema(("specialty_id", I), ("specialty_name", S)),
    "service_catalog": _schema(
        ("service_id", L), ("service_code", S), ("service_name", S), ("service_group", S), ("list_price", D2)),
    "earning_lines": _schema(
        ("service_ts", TS), ("doctor_name", S), ("department_name", S), ("visit_id", L),
        ("class_code", S), ("amount", D2), ("earning", D2)),
    "stock_issues": _schema(
        ("issue_ts", TS), ("voucher_code", S), ("warehouse_name", S), ("item_name", S), ("visit_id", L),
        ("form_type", I), ("payment_status", S), ("quantity", D3), ("sale_amount", D2),
        ("cost_amount", D2), ("package_amount", D2)),
    "stock_receipts": _schema(
        ("supplier_name", S), ("voucher_code", S), ("item_name", S), ("lot_no", S), ("unit_name", S),
        ("receipt_ts", TS), ("unit_price", D2), ("quantity", D3), ("unit_factor", T.DecimalType(9, 3)),
        ("issued_quantity", D3), ("amount", D2), ("form_type", I), ("warehouse_id", I)),
    "deleted_services": _schema(
        ("log_ts", TS), ("line_id", L), ("service_ts", TS), ("visit_id", L), ("user_id", L),
        ("service_id", L), ("quantity", D3), ("patient_amount", D2)),
    "app_users": _schema(("user_id", L), ("user_name", S)),
    "audit_log": _schema(
        ("source_table", S), ("log_ts", TS), ("row_id", L), ("landed_ts", TS), ("payload", S)),
    "mail_archive": _schema(("path", S), ("raw", T.BinaryType()), ("file_mtime", TS)),
}

HOSPITAL_TABLES = (
    "service_lines", "visits", "staff", "specialties", "service_catalog", "earning_lines",
    "stock_issues", "stock_receipts", "deleted_services", "app_users",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The stored rows of one table, read from Parquet."""
    return spark.read.parquet(table_path(source_dir, name))


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Projects ``df`` onto the declared columns and types (missing columns become null)."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def empty_to_null(df: DataFrame) -> DataFrame:
    """Text values equal to '' become null, as in the source database; blanks stay."""
    return df.select(*[
        F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def stored_as_folder(spark: SparkSession, source_dir: str, name: str) -> bool:
    """Whether a table is stored as a folder of files rather than as one file."""
    files = spark.read.parquet(table_path(source_dir, name)).inputFiles()
    return not (len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"))


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of the files landing in it, under its declared schema.

    A table stored as a directory is streamed as is; a table stored as one
    file is streamed from its folder with a file-name filter.
    """
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if stored_as_folder(spark, source_dir, name):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def read_jdbc_table(spark: SparkSession, url: str, name: str, query_table: str, properties: dict,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """A table read from a database over JDBC and cast to its declared schema.

    With a numeric or date ``partition_column`` and bounds, the read is split
    into ``num_partitions`` range queries that run in parallel on the executors.
    """
    if partition_column is not None:
        df = spark.read.jdbc(url, query_table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions or 1,
                             properties=properties)
    else:
        df = spark.read.jdbc(url, query_table, properties=properties)
    return cast_to_schema(df.toDF(*[c.lower() for c in df.columns]), SCHEMAS[name])
