"""Session helpers: building a session and finding the shared work folder.

Jobs that must survive executor loss or a restart write intermediate and final
results under the folder named by ``spark.checkpoint.dir``.  On a cluster that
folder is shared storage; the helpers here only ever read it from the session.
When it is unset and the master is local (tests, a laptop) a fresh temporary
folder is created and set, so local runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tessera") -> SparkSession:
    """A session with the settings these jobs are written for.

    AQE stays on so that joins on pre-aggregated sides can switch to
    broadcast at run time and skewed join partitions are split.  Streaming
    state (running totals per key) lives in RocksDB, off the JVM heap, since it
    grows with the number of keys.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate results.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  If
    neither is set and Spark runs in local mode, a new temporary folder is
    created and registered as the checkpoint directory.  On a cluster an unset
    value is an error, because a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running durable jobs")
    root = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage like a checkpoint, and later reads take only the columns they need.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
