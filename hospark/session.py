"""Session helpers: recommended settings and the shared output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the reports are tuned for. Adaptive execution coalesces the small
# shuffles of aggregated results and splits skewed join partitions (one doctor
# or one user may hold a large share of the rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Spark deletes a checkpoint once nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Mail files carry attachments; smaller Arrow batches bound the memory of
    # the parsing tasks.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}

OUTPUT_CONF = "hospark.output.dir"


def build_session(master: str | None = None, app: str = "hospark", **conf) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``hospark.output.dir``, else ``spark.checkpoint.dir``."""
    root = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        root = sc_dir
    if not root:
        raise RuntimeError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/hospark/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder and cuts its lineage.

    Used where a result is both written and returned, or read several times,
    so the work behind it runs once and survives the loss of an executor.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
