"""Combine DataFrames partition by partition without a shuffle or broadcast.

The DataFrame API has no such operation, so this module uses RDD `zip`. It calls the JVM version
because PySpark's would pickle every row through three Python processes per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def pin_partitions(df: DataFrame) -> tuple[DataFrame, int]:
    """Return `df` with partitioning that is stable across queries, and its partition count."""
    spark, rdd = df.sparkSession, df._jdf.rdd()
    pinned_jdf = spark._jsparkSession.createDataset(rdd, df._jdf.encoder())
    return DataFrame(pinned_jdf, spark), rdd.getNumPartitions()


def zip_partitions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine both DataFrames' columns by row position. Fails unless their partition sizes match."""
    spark = left.sparkSession
    zipped_rdd = left._jdf.javaRDD().zip(right._jdf.javaRDD()).rdd()
    encoders = getattr(spark._jvm, "org.apache.spark.sql.Encoders")
    encoder = encoders.tuple(left._jdf.encoder(), right._jdf.encoder())
    zipped_df = DataFrame(
        spark._jsparkSession.createDataset(zipped_rdd, encoder).toDF(), spark
    )
    return zipped_df.select("_1.*", "_2.*")
