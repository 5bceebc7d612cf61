"""Detect benchmark contamination in a corpus, including copies with changed numbers, names and units.

Items and documents are normalized into templates, in which each number, name or unit is a typed slot.
The templates are joined on sliding-window hashes. Aligned matches are grouped into one occurrence of an
item, which is reported if its slot values are consistent: values repeated in the item are also repeated
in the document, and distinct names or units remain distinct.

Names are detected by capitalization, which a copy may not preserve, so each text has a second template
that treats names as ordinary words. Text that varies with a slot value is normalized: pronouns map to a
single token, ordinals count as numbers, and currency symbols move after the amount like other units.
"""

from collections.abc import Iterator
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    Column,
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    from_json,
    lag,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from skirmish.llm import arrays
from skirmish.llm.frames import (
    settle,
    iter_text_slices,
    sanitize_text,
    exclude_documents,
)

# Spelled-out numbers and the suffixes of numeric ordinals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen half twice thrice
    first third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth
    st nd rd th
""".split()
# Units of length, mass, volume, time, speed, money and degree.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ cent cents dollar dollars euro euros yen rupee rupees peso pesos
    % percent degree degrees celsius fahrenheit kelvin
""".split()
# Common sentence-initial words, which are not treated as names even when capitalized.
SENTENCE_STARTERS = """
    a after all an and as assume at before but by calculate compute determine each every find for from given
    he her his how i if in it its last let next now of on she since so solve suppose that the their then
    there these they this to today we what when where which while who why with yesterday you
""".split()
# Pronouns that may change when a name is substituted.
PRONOUNS = (
    "he him his himself she her hers herself they them their theirs themselves".split()
)


class SlotKind(IntEnum):
    """The type of a template token."""

    WORD = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


MIN_ITEM_TOKENS = 5
_MIN_WORDS = 3
_MAX_FILTER_BITS = 2**28
_FILTER_BITS_PER_WINDOW = 1024
_BYTE_CLASSES = bytes(
    (
        1
        if byte >= 128 or chr(byte).isalpha()
        else 2 if chr(byte).isdigit() else 3 if chr(byte) in "$%" else 0
    )
    for byte in range(256)
)
_PRICE_PATTERN = r"(^|[^$])([$£¥€₹]) ?([0-9]+(?:[.,][0-9]+)*)"
_WINDOW_SCHEMA = "id long, named boolean, length int, start int, key long, slots array<struct<kind: int, value: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.75,
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) pair where the document contains the benchmark item.

    An occurrence qualifies if matching windows of `window` template tokens cover at least `min_tokens` of
    the item (or all of a shorter item) and its `consistency` is at least `min_consistency`. Consistency is
    the fraction of repeated slot values that repeat the same way in both texts. Each row reports the best
    occurrence's `n_tokens`, its `coverage` of the item, and the number of changed slots (`n_changed`).

    Case and punctuation are ignored. Null or empty texts, rows with a null id and items of fewer than
    five tokens never match. Duplicate rows count once. Other columns are ignored.
    """
    items = (
        benchmark.select(
            col("item_id").cast("long").alias("id"), sanitize_text().alias("text")
        )
        .dropna()
        .distinct()
    )
    item_windows = settle(
        items.mapInArrow(
            lambda batches: _item_windows(batches, window), _WINDOW_SCHEMA
        ).withColumn("slots", to_json("slots")),
        widths=collect_set(least("length", lit(window))),
    )
    key_filter = docs.sparkSession.sparkContext.broadcast(
        _build_key_filter(item_windows.rows, item_windows.count)
    )
    widths = sorted(item_windows.metrics["widths"])
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    ).dropna(subset="id")
    doc_windows = texts.mapInArrow(
        lambda batches: _document_windows(batches, widths, key_filter.value),
        _WINDOW_SCHEMA,
    )

    matches = doc_windows.alias("doc").join(
        item_windows.lookup.alias("item"), ["named", "key"]
    )
    occurrences = _check_slot_consistency(
        matches.select(
            col("doc.id").alias("doc_id"),
            col("item.id").alias("item_id"),
            "named",
            "item.length",
            "item.start",
            (col("doc.start") - col("item.start")).alias("offset"),
            from_json("item.slots", doc_windows.schema["slots"].dataType).alias(
                "asked"
            ),
            col("doc.slots").alias("given"),
        ),
        window,
    )
    valid_occurrences = occurrences.filter(
        (col("n_tokens") >= least("length", lit(min_tokens)))
        & (col("consistency") >= min_consistency)
    )
    score = struct(
        (col("n_tokens") / col("length")).alias("coverage"),
        "n_tokens",
        "consistency",
        "n_changed",
    )
    return (
        valid_occurrences.groupBy("doc_id", "item_id")
        .agg(F.max(score).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark))


def _check_slot_consistency(matches: DataFrame, window: int) -> DataFrame:
    """Group an item's matches at nearby document offsets and return one scored row per occurrence."""
    pair_keys = ["doc_id", "item_id", "named", "length"]
    offset_window = Window.partitionBy(*pair_keys).orderBy("offset")
    is_new_occurrence = coalesce(
        col("offset") - lag("offset").over(offset_window) > window // 2, lit(True)
    )
    # Duplicate rows produce duplicate matches, which would all land in the same window partition.
    unique_matches = matches.distinct()
    numbered = unique_matches.withColumn("jumps", is_new_occurrence).withColumn(
        "occurrence", count_if("jumps").over(offset_window)
    )
    occurrence_keys = [*pair_keys, "occurrence"]
    tokens = numbered.select(
        *occurrence_keys,
        "start",
        posexplode(arrays_zip("asked", "given")).alias("at", "slot"),
    )
    slot_mapping = struct(
        "slot.asked.kind",
        col("slot.asked.value").alias("old"),
        col("slot.given.value").alias("new"),
    )
    aligned = tokens.groupBy(*occurrence_keys, col("start") + col("at")).agg(
        F.min(slot_mapping).alias("fill")
    )
    occurrences = aligned.groupBy(*occurrence_keys).agg(
        count("*").alias("n_tokens"),
        collect_list(when(col("fill.kind") != int(SlotKind.WORD), col("fill"))).alias(
            "fills"
        ),
    )

    def count_distinct(key_fn) -> Column:
        return size(array_distinct(transform("fills", key_fn)))

    n_mappings = size(array_distinct("fills"))
    n_one_to_many = n_mappings - count_distinct(lambda slot: array(slot.kind, slot.old))
    # Distinct numbers may map to the same value, but distinct names or units must not.
    n_many_to_one = n_mappings - count_distinct(
        lambda slot: array(slot.new, when(slot.kind == int(SlotKind.NUMBER), slot.old))
    )
    n_consistent = size("fills") - n_mappings
    return occurrences.select(
        *occurrence_keys,
        "n_tokens",
        coalesce(
            try_divide(n_consistent, n_consistent + n_one_to_many + n_many_to_one),
            lit(1.0),
        ).alias("consistency"),
        size(F.filter("fills", lambda slot: slot.old != slot.new)).alias("n_changed"),
    )


def _build_key_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a key bitmap of at most 32 MB that filters out most corpus windows before the join."""
    n_bits = min(
        1 << (max(n_windows, 1) * _FILTER_BITS_PER_WINDOW).bit_length(),
        _MAX_FILTER_BITS,
    )
    bit_index = col("key").bitwiseAND(n_bits - 1)
    words = windows.groupBy(shiftright(bit_index, 6).cast("int").alias("word")).agg(
        bit_or(expr("shiftleft(1L, int(key & 63))")).alias("bits")
    )
    nonzero_words = words.toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


class _TemplateBatch:
    """Concatenated templates for a batch of texts. Consecutive slots of the same kind are merged."""

    def __init__(
        self,
        ids: pa.Array,
        named: bool,
        row: np.ndarray,
        kind: np.ndarray,
        value: np.ndarray,
    ):
        is_run_start = np.ones(len(row), bool)
        is_run_start[1:] = (
            (kind[1:] != kind[:-1])
            | (kind[1:] == SlotKind.WORD)
            | (row[1:] != row[:-1])
        )
        starts = np.flatnonzero(is_run_start)
        self.ids, self.named = ids, named
        self.row = row[starts]
        self.kind = kind[starts]
        self.value = np.add.reduceat(value, starts)
        self.length = np.bincount(self.row, minlength=len(ids))

    def keys(self, width: int) -> np.ndarray:
        """Hash the window starting at each token, including slot values if it has too few ordinary words."""
        is_word = self.kind == SlotKind.WORD
        keys = arrays.window_hashes(np.where(is_word, self.value, self.kind), width)
        cumulative_words = arrays.lengths_to_offsets(is_word)
        ambiguous_starts = np.flatnonzero(
            cumulative_words[width:] - cumulative_words[: len(keys)] < _MIN_WORDS
        )
        keys[ambiguous_starts] = arrays.window_hashes(
            self.value[(ambiguous_starts[:, None] + np.arange(width)).ravel()], width
        )[::width]
        return keys.view(np.int64)

    def windows(
        self, starts: np.ndarray, keys: np.ndarray, width: int
    ) -> pa.RecordBatch:
        """Return one row per window at `starts`, skipping windows that cross a text boundary."""
        starts = starts[self.row[starts] == self.row[starts + width - 1]]
        row = self.row[starts]
        token_indices = (starts[:, None] + np.arange(width)).ravel()
        kind = self.kind[token_indices].astype(np.int32)
        value = self.value[token_indices].view(np.int64)
        slots = arrays.to_struct_lists(
            np.arange(len(token_indices)) // width,
            len(starts),
            kind=kind,
            value=value * (kind != SlotKind.WORD),
        )
        return pa.record_batch(
            {
                "id": self.ids.take(row),
                "named": np.full(len(row), self.named),
                "length": self.length[row].astype(np.int32),
                "start": (starts - arrays.lengths_to_offsets(self.length)[row]).astype(
                    np.int32
                ),
                "key": keys[starts],
                "slots": slots,
            }
        )


def _build_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[_TemplateBatch]:
    for rows in (
        batch[part] for batch in batches for part in iter_text_slices(batch["text"])
    ):
        texts = pc.replace_substring_regex(
            rows["text"], r"[^\x00-\x7f\pL\pM\pN\p{Sc}]", " "
        )
        texts = pc.replace_substring_regex(texts, _PRICE_PATTERN, r"\1 \3 \2 ")
        # Emit one token per character for currency symbols and scripts written without spaces.
        texts = pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}£¥€₹]", r" \0 "
        )
        data, offsets = arrays.to_utf8_buffer(texts)
        tokens = arrays.tokenize(data, offsets, arrays.translate(data, _BYTE_CLASSES))
        normalized = pc.replace_substring(pc.utf8_lower(tokens.distinct), "ß", "ss")
        normalized = pc.replace_substring_regex(
            normalized, f"^(?:{'|'.join(PRONOUNS)})$", "they"
        )
        is_noise = pc.match_substring_regex(normalized, "^[$%]{2}").to_numpy(
            zero_copy_only=False
        )[tokens.code]
        row = tokens.row[~is_noise]
        code = tokens.code[~is_noise]
        kind = _classify_tokens(tokens.distinct, normalized)[code]
        value = arrays.hashes(normalized)[code]
        yield _TemplateBatch(rows["id"], True, row, kind, value)
        yield _TemplateBatch(
            rows["id"], False, row, kind * (kind != SlotKind.NAME), value
        )


def _classify_tokens(words: pa.Array, normalized: pa.Array) -> np.ndarray:
    def is_in(vocabulary: list[str]) -> pa.Array:
        return pc.is_in(normalized, pa.array(vocabulary, normalized.type))

    masks = {
        SlotKind.NUMBER: pc.or_(pc.utf8_is_numeric(words), is_in(NUMBER_WORDS)),
        SlotKind.UNIT: is_in([*UNITS, *"£¥€₹"]),
        SlotKind.NAME: pc.and_not(pc.utf8_is_title(words), is_in(SENTENCE_STARTERS)),
    }
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks.values()], list(masks)
    ).astype(np.uint8)


def _item_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield all benchmark item windows. A short item produces a single window of its own length."""
    for templates in _build_templates(batches):
        item_widths = np.minimum(templates.length, window)[templates.row]
        for width in range(min(MIN_ITEM_TOKENS, window), window + 1):
            keys = templates.keys(width)
            yield templates.windows(
                np.flatnonzero(item_widths[: len(keys)] == width), keys, width
            )


def _document_windows(
    batches: Iterator[pa.RecordBatch], widths: list[int], bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the document windows whose keys pass the bitmap filter."""
    for templates in _build_templates(batches):
        for width in widths:
            keys = templates.keys(width)
            is_candidate = bitmap[keys >> 6 & len(bitmap) - 1] >> (keys & 63) & 1
            yield templates.windows(np.flatnonzero(is_candidate), keys, width)
