"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from saleslake.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Cuts the lineage without tying the rows to any executor: a lost executor
    costs only its running tasks. Like Spark's own checkpoints, the files stay
    in the checkpoint folder until its owner clears it.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
