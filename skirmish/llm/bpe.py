"""Byte-level BPE implemented in SQL, with a separate DuckDB instance in each Spark task.

Texts are pre-tokenized into words with a regex. Each distinct word is exploded into one row per byte.
A recursive query joins adjacent rows to the merge table and merges the leftmost lowest-ranked pair
until no merges remain. Decoding joins token IDs to the vocabulary and concatenates the tokens in
order. The queries are in the `sql` directory. No shuffle is required.
"""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.resources import files
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from skirmish.llm import arrays
from skirmish.llm.frames import Fields, map_texts, with_struct_fields

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Code points assigned as letters or digits after Unicode 16. tiktoken treats them as unassigned when splitting.
RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

_SQL_QUERY_NAMES = (
    "merge_table",
    "contract_words",
    "contract_long_words",
    "spell_tokens",
)
_LONG_WORD_BYTES = 96
_SLICE_BYTES = 2**20
_MEMO_BYTES = 32 * 2**20
_RECENT_CODE_POINT_PATTERN = (
    "["
    + "".join(
        "-".join(chr(int(endpoint, 16)) for endpoint in hex_range.split("-"))
        for hex_range in RECENT_CODE_POINTS
    )
    + "]"
)
_UNASSIGNED_CODE_POINT = "\uffff"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token `ranks`, which also serve as token IDs, and the pre-tokenization `pattern`."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(self.pattern).groups:
            raise ValueError("the pattern's groups must not capture")


def read_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a file with one base64 token and its rank per line. Defaults to `DEFAULT_RANKS` in `$TOKENIZER_DIR`."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        .read_bytes()
        .splitlines()
    )
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)},
        pattern,
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add `n_tokens` and `token_ids` columns, encoding each text without truncation or special tokens.

    `token_ids` is an array or, if `packed` is set, a binary of little-endian 32-bit integers, the layout
    that training data loaders memory-map. `round_trip` adds a `decoded` column with the decoded bytes.
    Null or empty texts produce no tokens. Rows are encoded independently.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    queries = _read_queries()
    pattern = vocabulary.pattern

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[Fields]:
        with _BpeEncoder(broadcast_ranks.value, pattern, queries) as encoder:
            for texts in batches:
                ids, offsets = encoder.encode(texts)
                if packed:
                    column = arrays.from_utf8_buffer(
                        ids.view(np.uint8), offsets * ids.itemsize
                    )
                else:
                    column = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
                yield [
                    np.diff(offsets),
                    column,
                    *([encoder.decode(ids, offsets)] if round_trip else []),
                ]

    schema = (
        f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded binary" * round_trip
    )
    return with_struct_fields(docs, map_texts(encode_batches, schema, _SLICE_BYTES))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the `token_ids` array column into a binary `decoded` column.

    Null or empty arrays decode to empty bytes. Arrays containing a null or unknown ID decode to null.
    """
    broadcast_ranks = rows.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    queries = _read_queries()

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _BpeEncoder(broadcast_ranks.value, SPLIT_PATTERN, queries) as encoder:
            for batch in batches:
                lengths = batch.value_lengths().fill_null(0).to_numpy()
                for row_slice in arrays.slice_by_size(lengths, _SLICE_BYTES // 2):
                    ids = batch[row_slice].flatten().fill_null(-1).to_numpy()
                    yield pa.array(
                        encoder.decode(
                            ids, arrays.lengths_to_offsets(lengths[row_slice])
                        ),
                        pa.binary(),
                    )

    return rows.withColumn(
        "decoded",
        arrow_udf(decode_batches, "binary")(col("token_ids").cast("array<int>")),
    )


def _read_queries() -> dict[str, str]:
    return {
        name: (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
        for name in _SQL_QUERY_NAMES
    }


class _TokenIdCache:
    """A cache of packed token IDs that avoids re-encoding repeated strings. Cleared when full."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.Array]):
        self._work_out = encode_fn
        self._strings = self._ids = pa.array([], pa.large_binary())

    def joined(self, strings: pa.Array, group_offsets: np.ndarray) -> pa.Array:
        """Return the concatenated packed token IDs for each group of strings delimited by `group_offsets`."""
        if self._strings.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._strings = self._ids = pa.array([], pa.large_binary())
        encoded = strings.dictionary_encode()
        dictionary_indices = pc.index_in(self._strings, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices.drop_null()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(len(misses))
        self._strings = pa.concat_arrays([self._strings, misses])
        self._ids = pa.concat_arrays([self._ids, self._work_out(misses)])
        packed, byte_offsets = arrays.to_utf8_buffer(
            self._ids.take(cache_indices).take(encoded.indices)
        )
        return arrays.from_utf8_buffer(packed, byte_offsets[group_offsets])


class _BpeEncoder:
    """A per-task BPE encoder and decoder with its own DuckDB connection and bounded token ID caches."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, queries: dict[str, str]):
        self._pattern = regex.compile(pattern)
        self._queries = queries
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._ranks = pa.array(ranks.values(), pa.int32())
        self._stretches, self._words = _TokenIdCache(self._split), _TokenIdCache(
            self._contract
        )
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._db = duckdb.connect(config={"threads": "1", "temp_directory": ""})
        token_strings = [token.decode("latin-1") for token in ranks]
        self._db.register(
            "ranks", pa.table({"rank": self._ranks, "spelling": token_strings})
        )
        self._db.execute("CREATE TABLE vocabulary AS FROM ranks")
        self._db.execute(queries["merge_table"])

        data, offsets = arrays.to_utf8_buffer(self._tokens)
        interior_offsets = np.delete(np.arange(len(data) + 1), offsets)
        self._in_a_token = np.zeros((256, 256), bool)
        self._in_a_token[data[interior_offsets - 1], data[interior_offsets]] = True

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self._db.close()
        del self._stretches, self._words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, text_offsets = arrays.to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._pattern.pattern == SPLIT_PATTERN:
            # No word has a space after a visible character, so chunks split there can be tokenized independently.
            is_boundary[1:-1] = (
                (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] < 128)
            )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        packed, byte_offsets = arrays.to_utf8_buffer(
            self._stretches.joined(
                arrays.from_utf8_buffer(data, chunk_offsets),
                np.searchsorted(chunk_offsets, text_offsets),
            )
        )
        return packed.view("<i4"), byte_offsets // 4

    def _split(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.cast(pa.large_string())
        words = list(map(self._pattern.findall, texts.to_numpy(zero_copy_only=False)))
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _RECENT_CODE_POINT_PATTERN)
        ):
            text = texts[row].as_py()
            matches = self._pattern.finditer(
                regex.sub(_RECENT_CODE_POINT_PATTERN, _UNASSIGNED_CODE_POINT, text)
            )
            words[row] = [text[match.start() : match.end()] for match in matches]
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        return self._words.joined(
            pa.array(list(chain.from_iterable(words)), pa.large_binary()), offsets
        )

    def _contract(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges and return each word's packed token IDs. In-vocabulary words map to a single token.

        Other words are first split at byte pairs that occur in no token, which reduces the recursion depth.
        """
        data, offsets = arrays.to_utf8_buffer(words)
        whole_word_ids = (
            self._ranks.take(pc.index_in(words, self._tokens)).fill_null(-1).to_numpy()
        )
        needs_merge = np.repeat(whole_word_ids < 0, np.diff(offsets))
        is_segment_start = np.ones(len(data), bool)
        is_segment_start[1:] = ~self._in_a_token[data[:-1], data[1:]]
        is_segment_start[offsets[:-1]] = True
        segment_ids = np.cumsum(is_segment_start, dtype=np.int32)
        byte_rows = pa.table(
            {
                "word": segment_ids,
                "start": np.arange(len(data), dtype=np.int32),
                "token": self._byte_ranks[data],
            }
        )
        is_long = np.bincount(segment_ids)[segment_ids] > _LONG_WORD_BYTES
        token_by_offset = np.full(len(data), -1, "<i4")
        token_by_offset[offsets[:-1]] = whole_word_ids
        for query_name, length_mask in (
            ("contract_words", ~is_long),
            ("contract_long_words", is_long),
        ):
            if (mask := needs_merge & length_mask).any():
                merged = self._run(query_name, word_bytes=byte_rows.filter(mask))
                token_by_offset[merged["start"].to_numpy()] = merged["token"].to_numpy()
        starts = np.flatnonzero(token_by_offset >= 0)
        return arrays.from_utf8_buffer(
            token_by_offset[starts].view(np.uint8), 4 * np.searchsorted(starts, offsets)
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
        """Decode each token ID sequence to bytes, or to None if it contains an unknown ID."""
        lengths = np.diff(offsets)
        sequence_ids = arrays.segment_ids(lengths).astype(np.int32)
        positions = np.arange(len(ids), dtype=np.int32)
        result = self._run(
            "spell_tokens",
            sequences=pa.table(
                {"sequence": sequence_ids, "place": positions, "rank": ids}
            ),
        )
        decoded = [None if length else b"" for length in lengths]
        for row, n_known, text in zip(*result.to_pydict().values()):
            if n_known == lengths[row]:
                decoded[row] = text.encode("latin-1")
        return decoded

    def _run(self, query_name: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._db.register(name, table)
        return pa.table(self._db.sql(self._queries[query_name]))
