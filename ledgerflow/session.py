"""Session-level helpers: shared scratch folders and small driver-side frames."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    That is the ``spark.checkpoint.dir`` setting, or the folder already given to
    ``SparkContext.setCheckpointDir``. Only when neither exists (a local session, as in
    tests) is a fresh local folder created and registered for the session; on a cluster, where
    executors can't see each other's disks, that is an error."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/ledgerflow/{name}-{uuid.uuid4().hex[:12]}"


def small_frame(spark: SparkSession, rows, schema) -> DataFrame:
    """A DataFrame of a few driver-side rows (a plan, a date list) built from literals.

    Unlike ``createDataFrame`` on a Python list, the rows live in the query plan itself, so
    executing it needs no Python worker and no extra job. Meant for bounded metadata only."""
    fields = schema.fields
    if not rows:
        return spark.range(0).select(F.lit(None).cast(schema).alias("row")).select("row.*")
    def literal(v, f):
        if isinstance(f.dataType, T.TimestampNTZType) and v is not None:
            return F.lit(v.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(f.dataType).alias(f.name)
        return F.lit(v).cast(f.dataType).alias(f.name)

    structs = [F.struct(*[literal(v, f) for v, f in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
