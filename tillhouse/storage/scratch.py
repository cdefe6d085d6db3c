"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.encoding import get_encoding_options
from tillhouse.storage.folder import Folder
from tillhouse.tasks import limit_task_size


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir``, kept until the application ends.

    A session on one machine may leave the setting out. On a cluster it is required, since a
    temporary folder of one machine is invisible to the others.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_root = _create_local_temp_dir()
    return Folder(spark, scratch_root).new_temporary(label)


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``df`` to Parquet in shared scratch storage and read it back.

    This truncates the lineage, keeps the result stable if executors are lost or sources change, and
    gives the optimizer accurate size statistics. ``options`` are passed to the writer.
    """
    spark = df.sparkSession
    path = (create_scratch_folder(spark, label) / "rows").path
    df.write.options(**options).partitionBy(*partition_by).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(df.schema).parquet(path)


def materialize_large(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Run ``materialize`` under ``limit_task_size``, for plans that sort or aggregate."""
    with limit_task_size(df):
        return materialize(df, label, partition_by, **get_encoding_options(df))


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")
