"""Session helpers: table paths and the shared folder for durable state."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``{root}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``.  Jobs write cut
    lineage, streaming checkpoints and model bundles under it, so they
    survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        # The warehouse is the cluster's shared table store when no
        # checkpoint folder is named.
        path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_candlepath")
    return path


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "candlepath", purpose, uuid.uuid4().hex)


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh run folder and read it back.

    This cuts the lineage: later stages read the written files, so a lost
    executor costs a re-read, not a recomputation of every earlier stage.
    """
    path = run_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Run the jobs started meanwhile with generated code that the JVM compiles.

    It never compiles a method of over 8,000 bytes, and for rows of many columns Spark writes longer
    ones.  With this limit Spark handles such rows by one short method for a few columns.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
