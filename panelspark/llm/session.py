"""What the operators need from a Spark session: a shared folder and shipped code."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import panelspark
from panelspark.session import checkpoint_root


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per Spark application."""
    sc = spark.sparkContext
    if getattr(sc, "_panelspark_shipped", False):
        return
    top = Path(panelspark.__file__).parent
    target = os.path.join(tempfile.mkdtemp(prefix="panelspark-code-"), "panelspark_code.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for path in sorted(top.rglob("*.py")):
            z.write(path, path.relative_to(top.parent))
    sc.addPyFile(target)
    sc._panelspark_shipped = True


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage where several later steps read the same costly rows; a
    lost executor then costs a re-read and not a recomputation.
    """
    spark = df.sparkSession
    root = spark.sparkContext.getCheckpointDir() or checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
