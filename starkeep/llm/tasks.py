"""Helpers for running Python on executors: package distribution and size-bounded batches."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

# Intermediate arrays use about 20x the memory of the input text, so tasks process small slices.
_SLICE_BYTES = 1 << 19
_ROW_BYTES = 256

_SHIP_PACKAGE_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-source.zip"
    )
    with _SHIP_PACKAGE_LOCK:
        # If the package isn't a directory, it came from an archive spark-submit already shipped.
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for source_path in package_dir.rglob("*.py"):
                archive.write(source_path, source_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about 512 KiB, without splitting individual texts."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_slices(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `map_fn` with `mapInArrow`, slicing batches to limit the size of their `text`."""
    ship_package(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map_fn(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )

    return df.mapInArrow(process_partition, schema)


def with_scores(
    docs_df: DataFrame, score_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Add or overwrite `score` (a probability from `text`) and `predicted` (1 if score >= 0.5)."""
    ship_package(docs_df.sparkSession)

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row_slice in iter_slices(texts):
            scores[row_slice] = score_fn(texts[row_slice])
        return pa.array(scores)

    scored_df = docs_df.withColumn("score", predict_proba(sanitised_text()))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, to prune other columns and avoid name collisions."""
    return docs_df.select(col("doc_id").cast("long"), sanitised_text().alias("text"))


def sanitised_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
