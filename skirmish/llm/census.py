"""Count the corpus-wide frequency of each text's keys, shuffling about five bytes per key.

Counting n-grams with a group-by and a join back shuffles one row per n-gram three times. Instead, the
corpus is partitioned into blocks of bounded size. Each block pre-aggregates its keys, so it emits a hot
key only once, and sends one packed request per key range (bucket). The bucket's task sums the counts
and responds to each request with one byte per key, in request order. A block depends only on its rows,
so it can recompute its keys to decode the responses on any executor and after any retry.

No task receives requests from more than `FAN_IN` senders. With more blocks than that, relays form an
aggregation tree: each merges the requests of a group of blocks, forwards them upstream as a single
sender, and routes the responses back.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    length,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from skirmish.llm.arrays import from_utf8_buffer, mix64, to_utf8_buffer
from skirmish.llm.frames import ROW_BYTES, release_arrow_memory, settle

BLOCK_BYTES = 2 * 2**20
REQUEST_SCHEMA = "block long, bucket long, tags binary, counts binary"
MAX_LEVEL = 63
FAN_IN = 2**14
_RESPONSE_SCHEMA = "block long, bucket long, levels binary"
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus with `block`, `doc_id` and binary `text` columns, with each block in a single partition."""

    rows: DataFrame
    count: int

    def census(self, keys_per_byte: float) -> "Census":
        """Create a `Census` sized so that each task counts about as many keys as there are bytes in a block."""
        return Census(
            self.count, math.ceil(min(self.count, FAN_IN) * keys_per_byte) or 1, FAN_IN
        )

    def apply(
        self, func: Callable[[int, pa.RecordBatch], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func(block, documents)` to each block."""
        return self.rows.groupBy("block").applyInArrow(
            lambda key, docs: func(key[0].as_py(), _sort_documents(docs)), schema
        )

    def apply_with(
        self,
        other: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with `other` by block and apply `func(block, documents, rows)` to each group."""
        cogrouped = self.rows.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda key, docs, rows: func(key[0].as_py(), _sort_documents(docs), rows),
            schema,
        )


def partition_into_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> BlockedCorpus:
    """Hash-partition whole documents into blocks of about `block_bytes`.

    Duplicates are spread across blocks to avoid skew, even when they share a `doc_id`.
    """
    rows = docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("binary"), lit(b"")).alias("text"),
    ).withColumn("key", xxhash64("doc_id", "text"))
    skew_stats = settle(
        _measure_skewed_keys(rows, block_bytes),
        total=F.sum("nbytes"),
        found=F.count("key"),
    )
    n_blocks = math.ceil((skew_stats.metrics["total"] or 1) / block_bytes)
    n_partitions = max(
        n_blocks // _BLOCKS_PER_TASK,
        min(n_blocks, 3 * docs.sparkSession.sparkContext.defaultParallelism),
    )
    if skew_stats.metrics["found"]:
        skewed_rows = rows.join(skew_stats.lookup, "key", "left_semi")
        rows = rows.join(skew_stats.lookup, "key", "left_anti").unionByName(
            _salt_duplicate_keys(skewed_rows, n_partitions)
        )
    blocked_rows = rows.select(
        "doc_id", "text", pmod("key", lit(n_blocks)).alias("block")
    )
    return BlockedCorpus(blocked_rows.repartition(n_partitions, "block"), n_blocks)


def _measure_skewed_keys(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Sum `nbytes` for each `key` whose duplicates exceed a block. All other rows are summed under a null key."""
    sizes = rows.groupBy("key").agg(
        F.count("*").alias("copies"),
        F.sum(length("text").cast("long") + ROW_BYTES).alias("nbytes"),
    )
    is_skewed = (col("copies") > 1) & (col("nbytes") > block_bytes)
    return sizes.groupBy(when(is_skewed, col("key")).alias("key")).agg(
        F.sum("nbytes").alias("nbytes")
    )


def _salt_duplicate_keys(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Salt `key` so that each duplicate row gets a distinct value.

    Identical rows are counted and regenerated with sequence numbers, so keys are deterministic across
    retries. The explode runs in two stages, each with a fan-out of about the square root of the count.
    """
    duplicate_counts = rows.groupBy("key", "doc_id", "text").agg(
        F.count("*").alias("copies")
    )
    step = ceil(sqrt("copies"))
    salt_ranges = duplicate_counts.withColumn(
        "first", explode(sequence(lit(1), "copies", step))
    )
    salts = sequence("first", least(col("first") + step - 1, "copies"))
    salted_rows = salt_ranges.repartition(n_partitions, "key", "first").withColumn(
        "number", explode(salts)
    )
    return salted_rows.select("doc_id", "text", xxhash64("key", "number").alias("key"))


def _sort_documents(docs: pa.Table) -> pa.RecordBatch:
    [sorted_batch] = (
        docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    release_arrow_memory()
    return sorted_batch


@dataclass(frozen=True)
class Census:
    """A distributed frequency count over `senders` blocks or relays, with the key space split into `buckets` ranges."""

    senders: int
    buckets: int
    fan_in: int

    def ask(
        self,
        block: int,
        keys: np.ndarray,
        tags: np.ndarray | None = None,
        weights: np.ndarray | None = None,
    ) -> pa.Table:
        """Build a block's count requests for its 64-bit hashed `keys`. Each counts once unless `weights` is given.

        Within a bucket, a key is identified by its tag, by default its low 32 bits. Keys with the same bucket
        and tag are counted together, so collisions can only overcount. 64-bit `tags` make collisions negligible.
        """
        if tags is None and self.senders <= self.fan_in:
            unique_keys, counts = np.unique(keys, return_counts=True)
            tags = unique_keys.astype(np.uint32)
        else:
            unique_keys, first_indices, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            tags = unique_keys if tags is None else tags[first_indices]
            counts = np.bincount(inverse, weights)
        bucket_ids = (
            (unique_keys >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        ).astype(np.int64)
        starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        offsets = np.append(starts, len(bucket_ids))
        return pa.table(
            {
                "block": np.full(len(starts), block),
                "bucket": bucket_ids[starts],
                "tags": from_utf8_buffer(
                    tags.view(np.uint8), offsets * tags.itemsize
                ).cast(pa.binary()),
                "counts": from_utf8_buffer(
                    np.minimum(counts, 255).astype(np.uint8), offsets
                ).cast(pa.binary()),
            }
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Aggregate the counts and return one row of `block`, `bucket` and packed `levels` per request."""
        if self.senders <= self.fan_in:
            return requests.groupBy("bucket").applyInArrow(
                _aggregate_counts, _RESPONSE_SCHEMA
            )
        n_relays = math.ceil(self.senders / self.fan_in)
        parent = Census(n_relays, min(n_relays, self.fan_in), self.fan_in)

        def merge_requests(key: tuple, child_requests: pa.Table) -> pa.Table:
            tags, counts, _ = _unpack_requests(child_requests)
            merged = parent.ask(key[1].as_py(), mix64(tags), mix64(tags), counts)
            return merged.set_column(
                1, "bucket", pc.add(merged["bucket"], key[0].as_py() * parent.buckets)
            )

        def route_responses(child_requests: pa.Table, responses: pa.Table) -> pa.Table:
            tags, _, offsets = _unpack_requests(child_requests)
            return _build_responses(
                child_requests, levels(mix64(tags), responses), offsets
            )

        grouped_requests = requests.withColumn(
            "relay", expr(f"block div {self.fan_in}")
        ).groupBy("bucket", "relay")
        parent_responses = parent.answer(
            grouped_requests.applyInArrow(merge_requests, REQUEST_SCHEMA)
        )
        grouped_responses = parent_responses.withColumn(
            "origin", expr(f"bucket div {parent.buckets}")
        ).groupBy("origin", "block")
        return grouped_requests.cogroup(grouped_responses).applyInArrow(
            route_responses, _RESPONSE_SCHEMA
        )


def _unpack_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated tags and counts, and the offsets that delimit each request."""
    counts, offsets = to_utf8_buffer(requests["counts"].combine_chunks())
    tags, _ = to_utf8_buffer(requests["tags"].combine_chunks())
    return tags.view(f"u{len(tags) // len(counts)}"), counts, offsets


def _build_responses(
    requests: pa.Table, level: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return requests.select(["block", "bucket"]).append_column(
        "levels", from_utf8_buffer(level, offsets).cast(pa.binary())
    )


def _aggregate_counts(requests: pa.Table) -> pa.Table:
    tags, counts, offsets = _unpack_requests(requests)
    tag_indices = pa.array(tags).dictionary_encode().indices.to_numpy()
    level = np.minimum(
        np.ceil(2 * np.log2(np.bincount(tag_indices, counts))), MAX_LEVEL
    ).astype(np.uint8)
    return _build_responses(requests, level[tag_indices], offsets)


def levels(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the log-scale frequency of each key a block requested: 0 for one occurrence, plus 2 per doubling."""
    packed = (
        responses.select(["bucket", "levels"]).drop_null().sort_by("bucket")["levels"]
    )
    return to_utf8_buffer(packed.combine_chunks())[0][
        np.unique(keys, return_inverse=True)[1]
    ]
