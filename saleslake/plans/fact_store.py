"""The cleaned fact, stored once per state of its input and found again by later jobs.

A stored fact is named by a mark of the rows it was cleaned from, so a changed
input never meets an old fact. Its files hold one calendar quarter each and,
within it, neighbouring months, cities and categories, so a slice reads only
the files and row groups that can match.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.plans.fact import clean_transactions
from saleslake.session import checkpoint_dir

CLUSTERED_BY = ("year", "quarter", "month", "city", "category")
PARTITIONS = ("year", "quarter")
MONTH = ("year", "quarter", "month")


def rows_mark(tables: dict[str, DataFrame]) -> str:
    """A mark of the tables' columns and rows, in any order: one added, removed or altered row changes it.

    Costs one pass without an exchange.
    """
    sums = None
    for name, df in tables.items():
        missing = F.concat(F.lit(""), *[F.when(F.col(f"`{c}`").isNull(), F.lit("1")).otherwise(F.lit("0")) for c in df.columns])
        columns = [F.col(f"`{c}`") for c in df.columns]
        total = lambda digest: F.sum(digest.cast("decimal(20,0)")).cast("string")
        one = df.agg(F.lit(f"{name} {df.schema.simpleString()}").alias("name"), F.count(F.lit(1)).alias("n"),
                     total(F.xxhash64(missing, *columns)).alias("sum1"), total(F.xxhash64(*columns, missing)).alias("sum2"))
        sums = one if sums is None else sums.unionByName(one)
    return hashlib.sha256(repr(sorted(tuple(r) for r in sums.collect())).encode()).hexdigest()[:32]  # a row per table


def files_mark(tables: dict[str, DataFrame]) -> str:
    """A mark of tables read whole from files, by the checksums that the file system keeps.

    File times are not trusted: copying tools set them back. Where the file
    system keeps no checksums (a local disk), the rows are read instead.
    """
    known = []
    for name, df in tables.items():
        context = df.sparkSession.sparkContext
        for file in sorted(df.inputFiles()):
            path = context._jvm.org.apache.hadoop.fs.Path(file)
            checksum = path.getFileSystem(context._jsc.hadoopConfiguration()).getFileChecksum(path)
            if checksum is None:
                return rows_mark(tables)
            known.append((name, file, checksum.toString()))
    return hashlib.sha256(repr(known).encode()).hexdigest()[:32]


def write_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write a fact clustered for slices, replacing earlier output at ``path``, and return the stored one."""
    # dealt by month without drawing a sample for ranges first, which would clean every row twice
    clustered = fact.hint("rebalance", *MONTH).sortWithinPartitions(*CLUSTERED_BY)
    clustered.write.mode("overwrite").partitionBy(*PARTITIONS).parquet(path)
    return read_fact(fact.sparkSession, path, fact.schema)


def read_fact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """Finished tables in ``folder``: Spark leaves the file _SUCCESS in each when its last task is done."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    return sorted(s.getPath().getParent().toString() for s in pattern.getFileSystem(conf).globStatus(pattern) or [])


def _place(spark: SparkSession, mark: str) -> str:
    return f"{checkpoint_dir(spark)}/facts/{mark}"


def keep_fact(fact: DataFrame, mark: str) -> DataFrame:
    """Store a fact cleaned from the inputs that ``mark`` names, for :func:`stored_fact` to find.

    Each call writes a folder of its own, so jobs that read an equal fact are not disturbed.
    """
    return write_fact(fact, f"{_place(fact.sparkSession, mark)}/{uuid.uuid4().hex}")


def stored_fact(feeds: dict[str, DataFrame], dim: DataFrame, mark: str | None = None) -> DataFrame:
    """The cleaned fact of these inputs from the shared checkpoint folder; cleaned and stored there if it is missing.

    ``mark`` names the state of the inputs: :func:`files_mark` by default,
    which needs tables read whole; use :func:`rows_mark` for others.
    """
    spark = dim.sparkSession
    mark = mark or files_mark({**feeds, "products": dim})
    fact = clean_transactions(feeds, dim)
    found = finished_tables(spark, _place(spark, mark))
    return read_fact(spark, found[0], fact.schema) if found else keep_fact(fact, mark)
