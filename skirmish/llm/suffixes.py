"""Exact substring deduplication using prefix doubling over a sparse suffix array.

Suffixes start at *anchors*: in every run of a few dozen positions, the one whose next bytes have the
lowest hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical passages have anchors at the
same offsets, so sampling one position in thirty is enough. A suffix is first ranked by its leading bytes,
its *seed*. Then, as in Manber and Myers, "Suffix arrays" (1993), each iteration pairs a suffix's rank with
the rank of the suffix where its known prefix ends. Spark sorts the pairs, and equal pairs get the same new
rank, which roughly doubles the known prefix. A suffix is finished when its rank is unique, or when it is
still tied past the length threshold, which confirms a duplicate.

This resolves all but a few dozen bytes at each end of a duplicate. There, every window is compared
by 128-bit hash against all windows with the same seed.

A position is the block id times 2**32, plus an offset into the block's concatenated texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, shiftright

from skirmish.llm import arrays, census
from skirmish.llm.frames import settle
from skirmish.scratch import MaterializedTable

_OFFSET_BITS = 32
_OFFSET_MASK = 2**_OFFSET_BITS - 1
_SCAN_BYTES = 2**15
_PAIR_COLUMNS = ("first", "second", "shift", "length")
_SEEDS_SCHEMA = (
    "position long, first long, second long, lead int, n_windows int, context long"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = census.BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_removed`, the removed byte `spans`, and the `kept` bytes per document.

    A byte is removed if it is in a substring of `min_bytes` bytes that also starts at another position, in
    the same text or another. All occurrences are removed, and matches never cross document boundaries.
    Removal may split a multi-byte character, so `kept` is binary.

    Null text is treated as empty. Each row is a separate document, so duplicate rows match each other.
    Null ids are passed through, and other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    sizes = _WindowSizes(min_bytes)
    blocks = census.partition_into_blocks(docs, block_bytes)
    seeds = settle(_find_shared_seeds(blocks, sizes))
    confirmed = _run_prefix_doubling(seeds.rows, sizes)
    candidates = _find_candidate_windows(seeds.rows, confirmed.rows, min_bytes)
    seeds.release()
    counter = blocks.census(
        keys_per_byte=2
        * (candidates.metrics["windows"] or 0)
        / (blocks.count * block_bytes)
    )
    return _remove_duplicate_ranges(
        blocks, counter, confirmed.rows, candidates.rows, min_bytes
    )


@dataclass(frozen=True)
class _WindowSizes:
    """Sizes chosen so that every `window` contains the seed of the anchor for its first `stretch` positions."""

    window: int

    @property
    def seed(self) -> int:
        return max(self.window // 3, 1)

    @property
    def hashed(self) -> int:
        return min(8, (self.seed + 1) // 2)

    @property
    def stretch(self) -> int:
        return self.seed - self.hashed + 1


class _ConcatenatedTexts:
    """A block's texts in one buffer. A separator byte after each keeps ranges of different texts non-adjacent."""

    def __init__(self, rows: pa.RecordBatch):
        data, offsets = arrays.to_utf8_buffer(rows["text"])
        self.bytes = np.insert(data, offsets[1:], 0).tobytes() + bytes(8)
        self.start = offsets[:-1] + np.arange(len(rows))
        self.stop = offsets[1:] + np.arange(len(rows))

    def row_of(self, offset: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.start, offset, "right") - 1

    def digests(self, offsets: np.ndarray, length: int) -> np.ndarray:
        """Return the two halves of a 128-bit hash of the `length` bytes at each offset."""
        data, hash_fn = self.bytes, xxhash.xxh3_128_digest
        digests = np.fromiter(
            (hash_fn(data[pos : pos + length]) for pos in memoryview(offsets)),
            "S16",
            len(offsets),
        )
        return digests.view(np.uint64).reshape(-1, 2).T

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        slices = (
            self.bytes[start:stop]
            for start, stop in zip(memoryview(starts), memoryview(stops))
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts)
        )

    def anchors(self, sizes: _WindowSizes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor whose seed fits in its text, with the first and last window it represents."""
        words = np.ndarray(len(self.bytes) - 7, "<u8", self.bytes, strides=(1,))
        n_stretches = max(len(words) - sizes.stretch + 1, 0)
        minimizers = np.empty(n_stretches, np.uint32)
        for start in range(0, n_stretches, _SCAN_BYTES):
            ngrams = words[
                start : start + _SCAN_BYTES + sizes.stretch - 1
            ] << np.uint64(64 - 8 * sizes.hashed)
            sort_keys = arrays.mix64(ngrams) & ~np.uint64(_OFFSET_MASK) | np.arange(
                start, start + len(ngrams), dtype=np.uint64
            )
            minimizers[start : start + _SCAN_BYTES] = _sliding_minimum(
                sort_keys, sizes.stretch
            )
        is_boundary = np.ones(n_stretches + 1, bool)
        np.not_equal(minimizers[1:], minimizers[:-1], out=is_boundary[1:-1])
        boundaries = np.flatnonzero(is_boundary)
        anchor = minimizers[boundaries[:-1]].astype(np.int64)
        row_idx = self.row_of(anchor)
        first = np.maximum(boundaries[:-1], self.start[row_idx])
        last = boundaries[1:] - 1
        in_bounds = (anchor + sizes.seed <= self.stop[row_idx]) & (first <= last)
        return anchor[in_bounds], first[in_bounds], last[in_bounds]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_shared_seeds(blocks: census.BlockedCorpus, sizes: _WindowSizes) -> DataFrame:
    """Return the suffixes that may be part of a duplicate, with the seed hash in `first` and `second`.

    A window that contains a unique seed is itself unique and is pruned. An anchor's remaining
    `n_windows` windows start `lead` bytes before it, and `context` is a hash of all their bytes.
    """
    counter = blocks.census(keys_per_byte=4 / (sizes.stretch + 1))

    def request_counts(block_id: int, rows: pa.RecordBatch) -> pa.Table:
        texts = _ConcatenatedTexts(rows)
        return counter.ask(
            block_id, texts.digests(texts.anchors(sizes)[0], sizes.seed)[0]
        )

    def filter_shared(
        block_id: int, rows: pa.RecordBatch, responses: pa.Table
    ) -> pa.Table:
        texts = _ConcatenatedTexts(rows)
        anchor, first, last = texts.anchors(sizes)
        digests = texts.digests(anchor, sizes.seed)
        is_shared = census.levels(digests[0], responses) > 0
        stop_limit = np.where(
            is_shared, texts.stop[texts.row_of(anchor)], anchor + sizes.seed - 1
        )
        last = np.minimum(
            last, np.minimum.accumulate(stop_limit[::-1])[::-1] - sizes.window
        )
        n_windows = np.maximum(last - first + 1, 0)
        max_stop = np.maximum.accumulate(
            np.where(n_windows > 0, last + sizes.window, 0)
        )
        context = np.zeros(len(anchor), np.uint64)
        context[n_windows > 0] = texts.hashes(
            first[n_windows > 0], last[n_windows > 0] + sizes.window
        )
        columns = {
            "position": block_id << _OFFSET_BITS | anchor,
            "first": digests[0].astype(np.int64),
            "second": digests[1].astype(np.int64),
            "lead": (anchor - first).astype(np.int32),
            "n_windows": n_windows.astype(np.int32),
            "context": context.astype(np.int64),
        }
        return pa.table(columns).filter(is_shared & (anchor + sizes.seed <= max_stop))

    return blocks.apply_with(
        counter.answer(blocks.apply(request_counts, census.REQUEST_SCHEMA)),
        filter_shared,
        _SEEDS_SCHEMA,
    )


def _group_by_block(rows: DataFrame):
    return rows.withColumn("block", shiftright("position", _OFFSET_BITS)).groupBy(
        "block"
    )


def _run_prefix_doubling(seeds: DataFrame, sizes: _WindowSizes) -> MaterializedTable:
    """Return the ranges (`position` to `stop`) covered by suffixes still tied past the length threshold."""
    is_short = col("length") < sizes.window
    pairs = seeds.select(
        "position",
        "first",
        "second",
        lit(0).alias("shift"),
        lit(sizes.seed).alias("length"),
    )
    intermediates: list[MaterializedTable] = []
    while True:
        ranked = pairs.orderBy(*_PAIR_COLUMNS, "position").mapInArrow(
            _rerank, "position long, length int, rank long"
        )
        latest = settle(ranked, short=count_if(is_short))
        tied = reduce(
            DataFrame.union,
            [table.rows.filter(~is_short) for table in intermediates],
            latest.rows,
        )
        intermediates.append(latest)
        if not latest.metrics["short"]:
            break
        pairs = _group_by_block(tied).applyInArrow(
            lambda suffixes: _pair_suffixes(suffixes, sizes.window),
            "position long, first long, second long, shift int, length int",
        )
    confirmed = settle(
        _group_by_block(tied.drop("rank")).applyInArrow(
            _covered_ranges, "position long, stop long"
        )
    )
    for table in intermediates:
        table.release()
    return confirmed


def _rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each run of equal pairs its first position as its rank, and drop unique pairs.

    The sort splits a hot key across tasks, and each part gets its own rank. Equal ranks still imply
    equal bytes, and anything a split leaves unconfirmed is checked window by window.
    """
    carryover = None
    for batch in batches:
        rows = {name: batch[name].to_numpy() for name in ("position", *_PAIR_COLUMNS)}
        rows["rank"] = rows["position"]
        if carryover:
            rows = {
                name: np.concatenate([carryover[name], column])
                for name, column in rows.items()
            }
        equals_next = np.logical_and.reduce(
            [rows[name][:-1] == rows[name][1:] for name in _PAIR_COLUMNS]
        )
        starts = np.flatnonzero(np.append(True, ~equals_next))
        rows["rank"] = np.repeat(
            rows["rank"][starts], np.diff(starts, append=len(equals_next) + 1)
        )
        is_tied = equals_next | (rows["rank"] != rows["position"])[:-1]
        yield pa.record_batch(
            {name: rows[name][:-1][is_tied] for name in ("position", "length", "rank")}
        )
        carryover = {name: column[-1:] for name, column in rows.items()}
    if carryover and carryover["rank"] != carryover["position"]:
        yield pa.record_batch(
            {name: carryover[name] for name in ("position", "length", "rank")}
        )


def _pair_suffixes(suffixes: pa.Table, window_size: int) -> pa.Table:
    """Pair each short suffix with the one that extends its prefix the most, or just past `window_size` bytes."""
    suffixes = suffixes.sort_by("position")
    position, length, rank = (
        suffixes[name].to_numpy() for name in ("position", "length", "rank")
    )
    stop = position + length
    max_stop = np.maximum.accumulate(stop)
    target_stop = np.minimum(
        max_stop[np.searchsorted(position, stop, "right") - 1], position + window_size
    )
    left_idx = np.flatnonzero(target_stop > stop)
    right_idx = np.searchsorted(max_stop, target_stop[left_idx])
    return pa.table(
        {
            "position": position[left_idx],
            "first": rank[left_idx],
            "second": rank[right_idx],
            "shift": (position[right_idx] - position[left_idx]).astype(np.int32),
            "length": (stop[right_idx] - position[left_idx]).astype(np.int32),
        }
    )


def _covered_ranges(suffixes: pa.Table) -> pa.Table:
    position = suffixes["position"].to_numpy()
    return pa.table(
        list(_merge_ranges(position, position + suffixes["length"].to_numpy())),
        ["position", "stop"],
    )


def _merge_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges and merge those that overlap or are adjacent."""
    start, stop = np.sort(start), np.sort(stop)
    has_gap = np.ones(len(start) + 1, bool)
    has_gap[1:-1] = start[1:] > stop[:-1]
    return start[has_gap[:-1]], stop[has_gap[1:]]


def _find_candidate_windows(
    seeds: DataFrame, confirmed: DataFrame, window_size: int
) -> MaterializedTable:
    """Return runs of `n_windows` windows that extend outside the confirmed ranges, plus their possible matches.

    Confirmed runs are only needed for comparison, so two per distinct content suffice, however often a passage occurs.
    """

    def filter_uncovered(runs: pa.Table, ranges: pa.Table) -> pa.Table:
        start, stop = (
            np.append(-1, np.sort(ranges[name].to_numpy()))
            for name in ("position", "stop")
        )
        run_start = runs["position"].to_numpy()
        run_stop = run_start + runs["n_windows"].to_numpy() - 1 + window_size
        return runs.drop_columns("block").filter(
            stop[np.searchsorted(start, run_start, "right") - 1] < run_stop
        )

    runs = seeds.filter(col("n_windows") > 0).select(
        (col("position") - col("lead")).alias("position"),
        "n_windows",
        "first",
        "context",
    )
    cogrouped = _group_by_block(runs.drop("context")).cogroup(
        _group_by_block(confirmed)
    )
    unconfirmed = settle(
        cogrouped.applyInArrow(
            filter_uncovered, "position long, n_windows int, first long"
        )
    )
    unconfirmed_seeds = settle(unconfirmed.rows.select("first").distinct())
    # Aggregate before the join so that the seed of a passage found in most documents is not a hot key.
    representatives = runs.groupBy("first", "context", "n_windows").agg(
        array(F.min("position"), F.max("position")).alias("positions")
    )
    seed_matches = representatives.join(unconfirmed_seeds.lookup, "first", "left_semi")
    reference_runs = seed_matches.select(
        explode("positions").alias("position"), "n_windows"
    )
    candidates = settle(
        reference_runs.union(unconfirmed.rows.drop("first")).distinct(),
        windows=F.sum("n_windows"),
    )
    for table in (unconfirmed, unconfirmed_seeds):
        table.release()
    return candidates


def _remove_duplicate_ranges(
    blocks: census.BlockedCorpus,
    counter: census.Census,
    confirmed: DataFrame,
    candidates: DataFrame,
    window_size: int,
) -> DataFrame:
    """Count occurrences of the candidate windows, and remove the duplicates along with the confirmed ranges."""

    def get_window_offsets(side_input: pa.Table) -> np.ndarray:
        runs = side_input.select(["position", "n_windows"]).drop_null()
        return arrays.concat_ranges(
            runs["position"].to_numpy() & _OFFSET_MASK, runs["n_windows"].to_numpy()
        )

    def request_counts(
        block_id: int, rows: pa.RecordBatch, side_input: pa.Table
    ) -> pa.Table:
        keys, tags = _ConcatenatedTexts(rows).digests(
            get_window_offsets(side_input), window_size
        )
        return counter.ask(block_id, keys, tags)

    def remove_ranges(_: int, rows: pa.RecordBatch, side_input: pa.Table) -> pa.Table:
        texts = _ConcatenatedTexts(rows)
        offsets = get_window_offsets(side_input)
        duplicates = offsets[
            census.levels(texts.digests(offsets, window_size)[0], side_input) > 0
        ]
        ranges = [
            column.to_numpy() & _OFFSET_MASK
            for column in side_input.select(["position", "stop"]).drop_null().columns
        ]
        start, stop = _merge_ranges(
            np.append(ranges[0], duplicates),
            np.append(ranges[1], duplicates + window_size),
        )
        row_idx = texts.row_of(start)
        n_bytes = texts.stop - texts.start
        n_removed = np.bincount(row_idx, stop - start, len(rows)).astype(np.int64)
        kept_bytes = np.delete(
            arrays.to_utf8_buffer(rows["text"])[0],
            arrays.concat_ranges(start - row_idx, stop - start),
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": n_bytes,
                "n_removed": n_removed,
                "spans": arrays.to_struct_lists(
                    row_idx,
                    len(rows),
                    start=start - texts.start[row_idx],
                    stop=stop - texts.start[row_idx],
                ),
                "kept": arrays.from_utf8_buffer(
                    kept_bytes, arrays.lengths_to_offsets(n_bytes - n_removed)
                ).cast(pa.binary()),
            }
        )

    candidates, confirmed = (
        df.withColumn("block", shiftright("position", _OFFSET_BITS))
        for df in (candidates, confirmed)
    )
    responses = counter.answer(
        blocks.apply_with(candidates, request_counts, census.REQUEST_SCHEMA)
    )
    side_input = responses.unionByName(
        candidates, allowMissingColumns=True
    ).unionByName(confirmed, allowMissingColumns=True)
    return blocks.apply_with(side_input, remove_ranges, _RESULT_SCHEMA)
