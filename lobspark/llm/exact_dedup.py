"""Exact duplicate texts, found with mergeable counting quotient filters.

Every partition packs its text fingerprints into a counting quotient filter:
the leading bits of a fingerprint (its quotient) name a run, and the run keeps
the remaining bits in order, each with a count. Filters of different partitions
merge without loss by merging their runs. Only texts whose fingerprint has a
count above one are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import attach_groups, whole_text

#: Quotients held in one filter block, as a number of bits.
RUN_BITS = 6
#: Distinct fingerprints a partition gathers before it emits a filter and starts another.
FILTER_ENTRIES = 2_000_000

FILTER_SCHEMA = "block long, runs binary, remainders binary, counts binary"


def pack_filter(keys: np.ndarray, counts: np.ndarray, block_bits: int) -> pa.RecordBatch:
    """Counting quotient filter of sorted distinct 64-bit keys, one row for each non-empty block."""
    quotients = keys >> np.uint64(64 - block_bits - RUN_BITS)
    remainders = keys & np.uint64((1 << (64 - block_bits - RUN_BITS)) - 1)
    blocks, starts = np.unique(quotients >> np.uint64(RUN_BITS), return_index=True)
    ends = np.append(starts[1:], len(keys))
    runs = [np.bincount((quotients[a:b] & np.uint64((1 << RUN_BITS) - 1)).astype(np.int64), minlength=1 << RUN_BITS)
            .astype("<u4").tobytes() for a, b in zip(starts, ends)]
    return pa.record_batch({
        "block": pa.array(blocks.astype(np.int64)),
        "runs": pa.array(runs, pa.binary()),
        "remainders": pa.array([remainders[a:b].astype("<u8").tobytes() for a, b in zip(starts, ends)], pa.binary()),
        "counts": pa.array([counts[a:b].astype("<i8").tobytes() for a, b in zip(starts, ends)], pa.binary()),
    })


def unpack_block(block: int, runs: bytes, remainders: bytes, counts: bytes, block_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys and counts that a filter block was packed from."""
    quotients = np.repeat(np.arange(1 << RUN_BITS, dtype=np.uint64), np.frombuffer(runs, "<u4"))
    high = (np.uint64(block) << np.uint64(RUN_BITS)) | quotients
    return (high << np.uint64(64 - block_bits - RUN_BITS)) | np.frombuffer(remainders, "<u8"), np.frombuffer(counts, "<i8")


def merge_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and add up the counts of equal ones."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts, starts)


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Fingerprints (column ``fp``) that occur more than once, with their ``copies``."""
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = max(4, (4 * partitions - 1).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            keys, counts = merge_counts(np.append(keys, new), np.append(counts, np.ones(len(new), np.int64)))
            if len(keys) >= FILTER_ENTRIES:
                yield pack_filter(keys, counts, block_bits)
                keys, counts = keys[:0], counts[:0]
        if len(keys):
            yield pack_filter(keys, counts, block_bits)

    def merge(blocks: pa.Table) -> pa.Table:
        parts = [unpack_block(*row.values(), block_bits) for row in blocks.to_pylist()]
        keys, counts = merge_counts(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
        again = counts > 1
        return pa.table({"fp": keys[again].view(np.int64), "copies": counts[again]})

    filters = fingerprints.select("fp").mapInArrow(build, FILTER_SCHEMA)
    return filters.groupBy("block").applyInArrow(merge, "fp long, copies long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document the copy that stays: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; a null text counts as empty. The row
    with the largest doc_id of a group stays. Every input row gives one output
    row: rows that repeat a doc_id are counted one by one, and all rows with the
    group's largest id are marked as kept. A null doc_id stays only in a group
    without any id. An empty table gives an empty result, and other columns are
    not looked at.
    """
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("fp", F.xxhash64("text"))
    total = docs.count()
    repeated = materialize(repeated_fingerprints(texts), "repeated-fingerprints")
    suspects = attach_groups(texts, repeated, "fp", "copies", "doc_id", total)
    groups = (suspects.groupBy("fp", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1").select("keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")))
    groups = materialize(groups, "text-groups")
    rows = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    found = attach_groups(rows, groups, "text_sha256", "group_size", "doc_id", total, how="left")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")
