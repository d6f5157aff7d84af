"""Session settings the jobs rely on.

Jobs that store tables or keep streaming progress need a folder every
executor can reach.  They take it from the session's ``spark.checkpoint.dir``
(the cluster's shared checkpoint folder) unless a path is passed explicitly.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "branchlens.warehouse.dir"
#: Remembers the folder made for a local session; ``spark.checkpoint.dir`` can't be set once a session runs.
LOCAL_SHARED_CONF = "branchlens.shared.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a local master without one configured, a fresh private folder is
    created and set as the checkpoint folder; on a cluster the setting is
    required, since a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_SHARED_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="branchlens-")
    spark.conf.set(LOCAL_SHARED_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def warehouse_dir(spark: SparkSession) -> str:
    """Where jobs store tables: ``branchlens.warehouse.dir`` if set, else ``<checkpoint dir>/warehouse``."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    return configured.rstrip("/") if configured else f"{shared_dir(spark)}/warehouse"
