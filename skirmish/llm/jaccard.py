"""Exact Jaccard similarity self-join on word n-grams, using prefix filtering.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
Each set is sorted by corpus frequency, rarest first, and two sets can only be similar if their short
prefixes share an n-gram. Three optimizations keep large groups of duplicates cheap:

- N-grams that occur once sort first and cannot match, so only their count is stored. A document
  whose prefix contains only such n-grams is pruned immediately.
- Documents with the same set size and remaining n-grams share a fingerprint (`twins`) and enter the
  join as a single set. This covers exact duplicates and pages that differ only by a unique marker.
- Sets are grouped by a prefix n-gram, the blocking key (`home`), into bounded-size buckets called
  *cells*. The join on prefix n-grams pairs cells, and a task filters and verifies the sets of two cells.
  Each pair of sets belongs to one pair of cells, so it is verified once. The task emits edge counts
  and a spanning forest instead of all pairs.

Counting every edge among near-duplicates with different fingerprints takes quadratic time. Deduplication
needs only the connected components, so it connects the sets of each skewed blocking key first and then
skips comparisons between cells of the same component.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    greatest,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from skirmish.llm import arrays, census
from skirmish.llm.frames import settle, exclude_documents
from skirmish.llm.overlap import (
    Sets,
    meets_similarity_threshold,
    prefix_length,
    similar_pairs,
)
from skirmish.operators.components import connected_components, min_component_labels

SETS_PER_CELL = 256
_NGRAMS_PER_SET = 1024
_LEVEL_SHIFT = 57
_LOWERCASE_TABLE = bytes(range(256)).lower()
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_RANKED_SCHEMA = (
    "doc_id long, size long, n_shared long, twins binary, home long, ngrams array<long>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = census.BLOCK_BYTES,
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `n_links` per document.

    Text is split on ASCII whitespace, and A-Z is lowercased. Each document becomes a set of distinct
    shingles of `width` words, or a single shingle if it is shorter. Two documents share an edge if their
    Jaccard similarity is at least `threshold`. `component_id` is the smallest id in the connected
    component, and `n_links` is the number of direct neighbors. Shingles are compared by hash.

    Null texts and texts without words have an empty set and no edges. Rows with a null id are dropped.
    Rows with duplicate ids are compared and returned like any others. Other columns are ignored.
    """
    return _cluster_documents(
        docs,
        width,
        threshold,
        block_bytes,
        partial(_find_all_edges, cell_sets=cell_sets),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = census.BLOCK_BYTES,
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Keep the document with the smallest id in each `cluster_near_duplicates` cluster, preserving all columns.

    Rows with a null id or no words are always kept. Rows with the same id and text are deduplicated.
    """
    clusters = _cluster_documents(
        docs,
        width,
        threshold,
        block_bytes,
        partial(_find_spanning_edges, cell_sets=cell_sets),
    )
    matched_docs = clusters.filter(col("n_links") > 0)
    n_canonical = count_if(col("doc_id") == col("component_id")).alias("leads")
    duplicate_ids = settle(
        matched_docs.groupBy("doc_id").agg(n_canonical).filter(col("leads") != 1),
        repeated=F.max("leads"),
    )
    deduplicated = exclude_documents(docs, duplicate_ids.rows)
    if not duplicate_ids.metrics["repeated"]:
        return deduplicated
    canonical_duplicates = docs.join(
        duplicate_ids.rows.filter(col("leads") > 1), "doc_id", "left_semi"
    )
    return deduplicated.unionByName(
        canonical_duplicates.dropDuplicates(["doc_id", "text"])
    )


def _cluster_documents(
    docs: DataFrame,
    width: int,
    threshold: float,
    block_bytes: int,
    find_edges: Callable[[DataFrame, Fraction], DataFrame],
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    ranked = settle(
        _rank_ngrams_by_rarity(
            docs.filter(col("doc_id").isNotNull()), width, min_similarity, block_bytes
        )
    ).rows
    sets = settle(
        ranked.filter(col("twins").isNotNull())
        .groupBy("twins", "size", "n_shared", "home")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("leader"),
            first("ngrams", True).alias("ngrams"),
        )
    )
    components = settle(
        _label_components(
            sets.rows, find_edges(sets.rows, min_similarity), min_similarity
        )
    )
    sets.release()
    return ranked.join(components.lookup, "twins", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _rank_ngrams_by_rarity(
    docs: DataFrame, width: int, least: Fraction, block_bytes: int
) -> DataFrame:
    """Return each document's set `size` and, if it can match, its fingerprint (`twins`) and blocking key (`home`).

    `least` is the minimum Jaccard similarity. In each block, only one document per fingerprint stores the
    shared `ngrams`, encoded as integers that increase with corpus frequency.
    """
    blocks = census.partition_into_blocks(docs, block_bytes)
    counter = blocks.census(keys_per_byte=1 / 4)

    def request_frequencies(block_id: int, rows: pa.RecordBatch) -> pa.Table:
        return counter.ask(block_id, _hash_shingles(rows["text"], width)[1])

    def rank_ngrams(_: int, rows: pa.RecordBatch, responses: pa.Table) -> pa.Table:
        row, keys = _hash_shingles(rows["text"], width)
        level = census.levels(keys, responses).astype(np.int64)
        size, n_shared = (
            np.bincount(indices, minlength=len(rows))
            for indices in (row, row[level > 0])
        )
        shared_ngrams = (
            level << _LEVEL_SHIFT
            | (keys >> np.uint64(64 - _LEVEL_SHIFT)).astype(np.int64)
        )[level > 0]
        offsets = arrays.lengths_to_offsets(n_shared)
        prefix_lengths = prefix_length(size, n_shared, least)
        fingerprints, blocking_keys, ngrams = ([None] * len(rows) for _ in range(3))
        seen = set()
        for index in np.flatnonzero((prefix_lengths > 0) & (size > 0)):
            doc_ngrams = np.sort(shared_ngrams[offsets[index] : offsets[index + 1]])
            fingerprints[index] = xxhash.xxh3_128_digest(
                doc_ngrams, seed=int(size[index])
            )
            # Near-duplicates differ in their rarest n-grams but share the first one at the prefix's top frequency level.
            blocking_keys[index] = doc_ngrams[
                np.searchsorted(
                    doc_ngrams,
                    doc_ngrams[prefix_lengths[index] - 1]
                    >> _LEVEL_SHIFT
                    << _LEVEL_SHIFT,
                )
            ]
            if fingerprints[index] not in seen:
                seen.add(fingerprints[index])
                ngrams[index] = doc_ngrams
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "size": size,
                "n_shared": n_shared,
                "twins": pa.array(fingerprints, pa.binary()),
                "home": pa.array(blocking_keys, pa.int64()),
                "ngrams": pa.array(ngrams, pa.list_(pa.int64())),
            }
        )

    return blocks.apply_with(
        counter.answer(blocks.apply(request_frequencies, census.REQUEST_SCHEMA)),
        rank_ngrams,
        _RANKED_SCHEMA,
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices (ascending) and hashes of each text's distinct shingles."""
    data, offsets = arrays.to_utf8_buffer(texts)
    words = arrays.tokenize(
        arrays.translate(data, _LOWERCASE_TABLE),
        offsets,
        arrays.translate(data, _IS_WORD_BYTE),
    )
    n_words = np.bincount(words.row, minlength=len(texts))
    padded_lengths = np.where(n_words > 0, np.maximum(n_words, width), 0)
    starts = arrays.lengths_to_offsets(padded_lengths)
    word_hashes = np.zeros(starts[-1], np.uint64)
    word_hashes[arrays.concat_ranges(starts[:-1], n_words)] = arrays.hashes(
        words.distinct
    )[words.code]
    n_windows = np.maximum(padded_lengths - width + 1, 0)
    row = arrays.segment_ids(n_windows)
    keys = arrays.window_hashes(word_hashes, width)[
        arrays.concat_ranges(starts[:-1], n_windows)
    ]
    codes = (
        pa.array(keys + row.astype(np.uint64)).dictionary_encode().indices.to_numpy()
    )
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return row[is_first], keys[is_first]


def _find_all_edges(sets: DataFrame, least: Fraction, cell_sets: int) -> DataFrame:
    """Return edges from set `a` to a set `b` in its component, with a partial count of `a`'s neighbors (`partners`)."""
    return _join_cell_groups(
        _assign_cells(sets, cell_sets).withColumn("clan", col("cell")), least
    )


def _find_spanning_edges(sets: DataFrame, least: Fraction, cell_sets: int) -> DataFrame:
    """Return enough edges to produce the same connected components as `_find_all_edges`.

    The cells of a skewed blocking key are first compared along a binary tree. Each resulting component
    becomes one cell group (`clan`).
    """
    assigned_sets = _assign_cells(sets, cell_sets).withColumn("clan", col("cell"))
    skewed_sets = assigned_sets.filter(col("pieces") > 1)
    if skewed_sets.isEmpty():
        return _join_cell_groups(assigned_sets, least)
    parent_cell = xxhash64("home", shiftright("piece", 1)).alias("b")
    initial_edges = _compare(
        skewed_sets,
        skewed_sets.filter(col("piece") > 0)
        .select(col("cell").alias("a"), parent_cell)
        .distinct(),
        least,
    )
    cell_groups = settle(
        connected_components(initial_edges).select(
            col("node").alias("twins"), xxhash64("component").alias("clan")
        )
    )
    regrouped = sets.join(cell_groups.lookup, "twins", "left").withColumn(
        "home", coalesce("clan", "home")
    )
    return initial_edges.union(
        _join_cell_groups(
            _assign_cells(regrouped, cell_sets).withColumn(
                "clan", coalesce("clan", "cell")
            ),
            least,
        )
    )


def _assign_cells(sets: DataFrame, cell_sets: int) -> DataFrame:
    """Assign each set a `cell`, salting blocking keys with too many or oversized sets into `pieces` cells."""
    weight = greatest(lit(1), col("n_shared") / _NGRAMS_PER_SET)
    cell_counts = sets.groupBy("home").agg(
        ceil(F.sum(weight) / cell_sets).alias("pieces")
    )
    salt = pmod(xxhash64("twins"), coalesce("pieces", lit(1)))
    sets_with_counts = sets.join(
        settle(cell_counts.filter(col("pieces") > 1)).lookup, "home", "left"
    )
    return sets_with_counts.withColumns({"piece": salt, "cell": xxhash64("home", salt)})


def _join_cell_groups(placed: DataFrame, least: Fraction) -> DataFrame:
    """Find edges within cells and between groups. A group (`clan`) is one cell, or several whose sets are all connected."""
    postings = settle(_build_prefix_postings(placed, least))
    edges = _compare(placed, _find_candidate_group_pairs(postings.rows, least), least)
    postings.release()
    return edges


def _build_prefix_postings(placed: DataFrame, least: Fraction) -> DataFrame:
    """Return the set size range and longest suffix length (from the n-gram on) per prefix n-gram and cell group."""
    min_overlap = expr(
        f"(size * {least.numerator} + {least.denominator - 1}) div {least.denominator}"
    )
    prefix = F.slice("ngrams", 1, (col("n_shared") - min_overlap + 1).cast("int"))
    prefix_ngrams = placed.select(
        "clan", "size", "n_shared", posexplode(prefix).alias("position", "ngram")
    )
    return prefix_ngrams.groupBy("ngram", "clan").agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max(col("n_shared") - col("position")).alias("rest"),
    )


def _find_candidate_group_pairs(postings: DataFrame, least: Fraction) -> DataFrame:
    """Return cell group pairs `a` < `b` that share a prefix n-gram passing the length and positional filters."""
    # The smaller set of a pair can use a shorter prefix, since the other set is at least as large.
    short_postings = postings.filter(
        meets_similarity_threshold(col("rest"), col("smallest"), col("smallest"), least)
    ).alias("x")
    candidates = short_postings.join(postings.alias("y"), "ngram").filter(
        (col("x.clan") != col("y.clan"))
        & (col("x.smallest") <= col("y.largest"))
        & (col("x.largest") * least.denominator >= col("y.smallest") * least.numerator)
        & meets_similarity_threshold(
            F.least("x.rest", "y.rest"), col("x.smallest"), col("y.smallest"), least
        )
    )
    return candidates.select(
        F.least("x.clan", "y.clan").alias("a"), greatest("x.clan", "y.clan").alias("b")
    ).distinct()


def _compare(placed: DataFrame, clans: DataFrame, least: Fraction) -> DataFrame:
    """Find edges within each cell and between the cells of each group pair (`a`, `b`) in `clans`."""
    members = collect_list(struct("twins", "copies", "size", "ngrams")).alias("members")
    cells = settle(
        placed.groupBy("cell", "clan").agg(members, count("*").alias("n_members"))
    )
    left = cells.rows.select(col("clan").alias("a"), col("members").alias("left"))
    cross_cell = (
        clans.join(left, "a").join(left.toDF("b", "right"), "b").select("left", "right")
    )
    within_cell = cells.rows.filter(col("n_members") > 1).select(
        col("members").alias("left")
    )
    candidates = cross_cell.unionByName(within_cell, allowMissingColumns=True)
    edges = settle(
        candidates.mapInArrow(
            lambda batches: _verify_candidates(batches, least),
            "a binary, b binary, partners long",
        )
    )
    cells.release()
    return edges.rows


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            _build_spanning_forest(left.values, right.values, least)
            for left, right in zip(batch["left"], batch["right"])
        ]
        yield pa.concat_batches(forests)


def _build_spanning_forest(
    left: pa.StructArray, right: pa.StructArray | None, least: Fraction
) -> pa.RecordBatch:
    """Compare two cells, or `left` with itself, and return one edge per matched set to its component root."""
    members = left if right is None else pa.concat_arrays([left, right])
    fingerprints, doc_counts, size, ngrams = members.flatten()
    sets = Sets(
        size.to_numpy(),
        np.diff(ngrams.offsets.to_numpy()).astype(np.int64),
        ngrams.flatten().to_numpy(),
    )
    x, y = similar_pairs(
        sets,
        np.arange(len(left)),
        np.arange(0 if right is None else len(left), len(members)),
        least,
    )
    doc_counts = doc_counts.to_numpy()
    neighbor_counts = np.bincount(x, doc_counts[y], len(members)) + np.bincount(
        y, doc_counts[x], len(members)
    )
    matched = np.flatnonzero(neighbor_counts)
    roots = min_component_labels(x, y, len(members))[matched]
    return pa.record_batch(
        {
            "a": fingerprints.take(matched),
            "b": fingerprints.take(roots),
            "partners": neighbor_counts[matched].astype(int),
        }
    )


def _label_components(sets: DataFrame, edges: DataFrame, least: Fraction) -> DataFrame:
    """Return `component_id` and `n_links` for each fingerprint (`twins`) whose documents have at least one edge."""
    components = connected_components(edges).withColumnRenamed("node", "twins")
    neighbor_counts = edges.groupBy(col("a").alias("twins")).agg(
        F.sum("partners").alias("partners")
    )
    copies_are_similar = meets_similarity_threshold(
        col("n_shared"), col("size"), col("size"), least
    )
    n_links = coalesce("partners", lit(0)) + when(
        copies_are_similar, col("copies") - 1
    ).otherwise(0)
    matched_sets = settle(
        sets.join(neighbor_counts, "twins", "left")
        .join(components, "twins", "left")
        .select(
            "twins",
            "leader",
            coalesce("component", "twins").alias("component"),
            n_links.alias("n_links"),
        )
        .filter(col("n_links") > 0)
    ).rows
    component_ids = settle(
        matched_sets.groupBy("component").agg(F.min("leader").alias("component_id"))
    )
    return matched_sets.join(component_ids.lookup, "component").select(
        "twins", "component_id", "n_links"
    )
