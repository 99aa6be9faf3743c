"""Flag duplicate candidates by shuffling two bytes of fingerprint per row instead of row data.

This is the distributed single-shot Bloom filter of Sanders, Schlag and Müller (2013):

1. Each partition sorts its rows' short fingerprints and sends them, Golomb-coded, to the owner of
   each fingerprint range.
2. Each owner responds to every message with a bitmap of the fingerprints received more than once.
3. Each partition sorts its rows locally by fingerprint and zips them with the decoded bitmaps.

Tasks are stateless and nothing is cached, so Spark can recompute partitions after executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from starkeep.llm import golomb
from starkeep.llm.carrying import ROW_COLUMN, wrap_rows
from starkeep.llm.partitions import pin_partitions, zip_partitions
from starkeep.llm.tasks import ship_package

# A message holds distinct fingerprints, the indices of those duplicated within the sender, and the
# cumulative count of their extra rows, so a hot key costs its owner no more than any other key.
_MESSAGE_SCHEMA = pa.schema(
    {
        "owner": pa.int32(),
        "sender": pa.int32(),
        "prints": pa.binary(),
        "repeated": pa.binary(),
        "extra": pa.binary(),
    }
)
_RESPONSE_SCHEMA = (
    "owner int, sender int, repeated binary, extra binary, size long, bitmap binary"
)

_ROWS_PER_OWNER = 1 << 21


def mark_duplicate_candidates(
    df: DataFrame, key: Column, false_suspicion: float
) -> DataFrame:
    """Wrap each row in `ROW_COLUMN` and add a `suspect` flag that is false only for unique keys.

    `false_suspicion` is the false positive rate: the approximate fraction of unique rows flagged.
    `df` must be deterministic because it is evaluated more than once.
    """
    if not (row_count := df.count()):
        return wrap_rows(df, suspect=lit(False))
    ship_package(df.sparkSession)
    hashed, num_senders = pin_partitions(wrap_rows(df, hash=xxhash64(key)))
    parallelism = min(num_senders, df.sparkSession.sparkContext.defaultParallelism)
    num_owners = max(math.ceil(row_count / _ROWS_PER_OWNER), parallelism)
    span = math.ceil(row_count / false_suspicion / num_owners)
    fingerprinted = hashed.withColumn("print", pmod("hash", lit(num_owners * span)))

    candidate_flags = (
        fingerprinted.select(spark_partition_id().alias("sender"), "print")
        .mapInArrow(
            partial(encode_messages, span=span), from_arrow_schema(_MESSAGE_SCHEMA)
        )
        .groupBy("owner")
        .applyInArrow(build_responses, _RESPONSE_SCHEMA)
        .repartitionById(num_senders, "sender")
        .mapInArrow(decode_responses, "suspect boolean")
    )
    return zip_partitions(
        fingerprinted.sortWithinPartitions("print").select(ROW_COLUMN), candidate_flags
    )


def encode_messages(
    batches: Iterable[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's fingerprints by owner. Owner i covers [i * span, (i + 1) * span)."""
    if not (batches := [batch for batch in batches if len(batch)]):
        return
    partition = pa.Table.from_batches(batches)
    fingerprints, counts = np.unique(partition["print"].to_numpy(), return_counts=True)
    owners, owner_starts = np.unique(fingerprints // span, return_index=True)
    chunks = np.split(fingerprints % span, owner_starts[1:]), np.split(
        counts - 1, owner_starts[1:]
    )
    messages = [
        {
            "owner": owner,
            "sender": partition["sender"][0],
            "prints": golomb.encode(offsets),
            "repeated": golomb.encode(np.flatnonzero(extra_counts)),
            "extra": golomb.encode(np.cumsum(extra_counts[extra_counts > 0])),
        }
        for owner, offsets, extra_counts in zip(owners.tolist(), *chunks, strict=True)
    ]
    yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def build_responses(messages: pa.Table) -> pa.Table:
    """Replace each message's fingerprints with a bitmap of those also sent by other partitions."""
    sender_fingerprints = [
        golomb.decode(encoded) for encoded in messages["prints"].to_pylist()
    ]
    sizes = np.array([len(fingerprints) for fingerprints in sender_fingerprints])
    _, inverse, sender_counts = np.unique(
        np.concatenate(sender_fingerprints), return_inverse=True, return_counts=True
    )
    shared_masks = np.split(sender_counts[inverse] > 1, np.cumsum(sizes)[:-1])
    bitmaps = pa.array(
        [np.packbits(mask).tobytes() for mask in shared_masks], pa.binary()
    )
    responses = messages.drop_columns("prints").append_column("size", pa.array(sizes))
    return responses.append_column("bitmap", bitmaps)


def decode_responses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a duplicate candidate flag for each row of a partition, in fingerprint order."""
    responses = [response for batch in batches for response in batch.to_pylist()]
    for response in sorted(responses, key=lambda response: response["owner"]):
        shared_mask = np.unpackbits(
            np.frombuffer(response["bitmap"], np.uint8), count=response["size"]
        )
        duplicate_idx = golomb.decode(response["repeated"])
        cumulative_extra = golomb.decode(response["extra"])
        counts = np.ones(response["size"], np.int64)
        counts[duplicate_idx] += np.diff(cumulative_extra, prepend=0)
        yield pa.record_batch(
            {"suspect": np.repeat((shared_mask == 1) | (counts > 1), counts)}
        )
