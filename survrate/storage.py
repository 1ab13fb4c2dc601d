"""Where jobs keep checkpoints, saved models and output tables.

Jobs write only below the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster).  On a local master with no setting, a new
folder under the system temp directory is used and recorded as the session's
checkpoint directory.  A cluster without the setting is an error: a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, making sure RDD checkpoints use it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder on a shared file system; "
                "checkpoints and job outputs are written below it"
            )
        configured = tempfile.mkdtemp(prefix="survrate-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the session's shared folder and read it back.

    Later steps start from the written rows and read only the columns they need.
    The size of a written table is known, so joins to a small one broadcast it.
    Spark splits a hot key between tasks in a join to a written table, but not where
    the same stage also aggregates one of the sides.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Compute ``df`` once and cut its lineage (a reliable checkpoint below
    the shared folder).  Used for intermediates read by several later steps,
    so they are not recomputed from the raw tables each time, and a lost
    executor re-reads the checkpoint instead of replaying the lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
