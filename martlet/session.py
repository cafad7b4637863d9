"""Session helpers: building a local session and finding shared storage.

Jobs that write intermediate or final data need a folder that every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``
(or set with ``SparkContext.setCheckpointDir``); the helpers below read it from
the running session and never fall back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "martlet", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session for development and tests.

    Adaptive execution stays on so joins and shuffles are re-planned from
    runtime sizes; the web UI is off because nothing here serves pages.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    A single-machine (``local``) session without one gets a fresh temporary
    folder; any other session without one is an error, so a cluster job
    never writes to one machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martlet-", dir="/tmp"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/martlet/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    once (an eager ``checkpoint()`` of an unpersisted frame computes it a
    second time to write it) and holds nothing in executor memory.  Column
    values, including any partition ids computed before the write, are kept.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
