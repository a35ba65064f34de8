"""Loading the hospital tables under declared schemas.

The job casts every table to its declared schema, turns empty text into null
(the source database treats '' as null), writes the normalised copies for the
reports, and reports per table how many rows it holds, how many text cells
were empty and how many rows point at a registration that does not exist.
The counts are collected with ``observe`` while the table is written, so
each table is read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hospark.session import run_dir
from hospark.sources.tables import HOSPITAL_TABLES, SCHEMAS, cast_to_schema, read_table

REPORT_SCHEMA = "table_name string, rows bigint, empty_to_null bigint, orphan_visits bigint"


def load_source_tables(spark: SparkSession, source_dir: str, out_path: str,
                       tables: Sequence[str] = HOSPITAL_TABLES, overwrite: bool = False,
                       parallel: int = 4) -> DataFrame:
    """Casts, normalises and writes each table under ``out_path/<table>``; returns the counts."""
    known = read_table(spark, source_dir, "visits").select("visit_id")

    def load(name: str):
        schema = SCHEMAS[name]
        typed = cast_to_schema(read_table(spark, source_dir, name), schema)
        texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
        empties = sum((F.when(F.col(c) == "", 1).otherwise(0) for c in texts), F.lit(0))
        typed = typed.withColumn("_empty", empties)
        orphans = 0
        if "visit_id" in typed.columns and name != "visits":
            # Only the registrations' ids are compared; the rows themselves are written without a shuffle.
            used = typed.where("visit_id is not null").groupBy("visit_id").count()
            orphans = used.join(known, "visit_id", "left_anti").agg(F.sum("count")).first()[0] or 0
        obs = Observation(f"load_{name}")
        observed = typed.observe(obs, F.count(F.lit(1)).alias("rows"), F.sum("_empty").alias("empty"))
        normal = observed.select(*[
            (F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)) if f.name in texts else F.col(f.name))
            .alias(f.name) for f in schema.fields])
        normal.write.mode("overwrite" if overwrite else "errorifexists").parquet(f"{out_path}/{name}.parquet")
        m = obs.get
        return name, int(m["rows"]), int(m["empty"] or 0), int(orphans)

    # The tables are independent: load a few at once as concurrent jobs.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        report = list(pool.map(load, tables))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def run_load_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_source_tables(spark, source_dir, run_dir(spark, "load_source_tables"))


def _load_sql() -> str:
    parts = []
    for name in HOSPITAL_TABLES:
        fields = SCHEMAS[name].fields
        texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
        empty = " + ".join(f"COALESCE(CAST({c} = '' AS INTEGER), 0)" for c in texts) or "0"
        has_visit = any(f.name == "visit_id" for f in fields) and name != "visits"
        orphan = ("COUNT(*) FILTER (WHERE visit_id IS NOT NULL AND NOT EXISTS "
                  f"(SELECT 1 FROM visits v WHERE v.visit_id = {name}.visit_id))") if has_visit else "0"
        parts.append(f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, "
                     f"CAST(COALESCE(SUM({empty}), 0) AS BIGINT) AS empty_to_null, "
                     f"CAST({orphan} AS BIGINT) AS orphan_visits FROM {name}")
    return "\nUNION ALL\n".join(parts)


# DuckDB SQL over the stored tables: rows, empty text cells and orphan registrations per table.
LOAD_SOURCE_TABLES_SQL = _load_sql()
