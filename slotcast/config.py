"""Session-level settings: where to write intermediate tables, broadcast limits."""

import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest lookup, in rows, that a job broadcasts to every task; larger
# lookups are joined by shuffle (with AQE skew splitting).
BROADCAST_ROWS_CONF = "slotcast.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Intermediate tables, stream checkpoints and sinks go below it, so they
    survive the loss of any executor.  Where it is unset, a session on a local
    master gets a temporary folder; on a cluster that is an error."""
    jdir = spark.sparkContext.getCheckpointDir()
    folder = jdir or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster"):
        folder = tempfile.mkdtemp(prefix="run-")
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path)")
    if not jdir:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/slotcast/{name}-{uuid.uuid4().hex[:12]}"
