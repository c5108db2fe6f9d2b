"""Materialization of intermediate results in the cluster's shared checkpoint directory.

Results that are read more than once are written there instead of cached, so losing an executor
causes neither data loss nor a recomputation that could produce different output.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used yet."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating lineage and giving it a known size."""
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows in the same pass."""
    materialized_df, (count,) = materialize_with_metrics(df, F.count("*"))
    return materialized_df, count


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also compute small ``aggregates`` in the same pass."""
    observation = Observation()
    exprs = {f"figure_{index}": expr for index, expr in enumerate(aggregates)}
    materialized_df = materialize(
        df.observe(observation, *(exprs[name].alias(name) for name in exprs))
    )
    metrics = observation.get
    return materialized_df, [metrics[name] for name in exprs]


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return context.getCheckpointDir()
