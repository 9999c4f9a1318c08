"""Session settings and the shared folder for job outputs and checkpoints."""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: UTC times, adaptive execution (runtime
# partition coalescing, skew-join splitting, join re-planning).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "orgpulse", master: str = None, conf: dict = None) -> SparkSession:
    """A session with the recommended settings; `conf` overrides them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder shared by the "
                           "cluster, or pass an explicit output folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job `name` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/orgpulse/{name}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, name: str, out_dir: str = None) -> str:
    return out_dir.rstrip("/") if out_dir else run_folder(spark, name)


def write_table(df: DataFrame, path: str, options: dict = None) -> DataFrame:
    """Write `df` as Parquet (replacing an earlier table) and read it back.

    Reading the written table back cuts the lineage: later steps and lost
    executors restart from the files, not from the whole plan.
    """
    df.write.mode("overwrite").options(**(options or {})).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if there is none yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_text_lines(lines: DataFrame, path: str, order: str = "line_no",
                     text: str = "line") -> None:
    """Overwrite one UTF-8 text file (a folder with one part) with the lines in order.

    The text is small (a report), so it is gathered into one task on purpose.
    """
    (lines.repartition(1).sortWithinPartitions(order).select(text)
     .write.mode("overwrite").text(path))
