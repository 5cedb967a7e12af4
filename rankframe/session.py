"""Session helpers: the shared checkpoint folder and lineage cuts.

Jobs never pick a machine-local folder. Everything that must outlive a task --
reliable checkpoints and job outputs without an explicit path -- goes under the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the session (``spark.checkpoint.dir`` or ``setCheckpointDir``).  Only a
    local-mode session without one gets a fresh folder of its own; on a cluster an
    unset folder is an error, since a machine-local path is not shared.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine: a fresh local folder is shared by every task of the session.
        root = tempfile.mkdtemp(prefix="rankframe-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder, for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/rankframe-{name}-{uuid.uuid4().hex}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and cut its lineage.

    Used where two actions must see identical rows and partitions (distributed
    ranking), and where a small intermediate is read several times.  The copy is
    written to the shared checkpoint folder, so losing an executor afterwards does
    not force a recomputation that could differ.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
