"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import random
import string
import sys

import pyarrow as pa
import pytest
import tiktoken

from skirmish.llm import bpe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.read_vocabulary()


def encode_with_tiktoken(
    vocabulary: bpe.Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def encode_in_single_task(
    vocabulary: bpe.Vocabulary, texts: list[str]
) -> list[list[int]]:
    with bpe._BpeEncoder(
        vocabulary.ranks, vocabulary.pattern, bpe._read_queries()
    ) as encoder:
        ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def test_encode_matches_tiktoken_and_round_trips(spark, vocabulary):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "it's  they'll\n\n  end ",
        "<|endoftext|>",
        "a\x1c\x1d b\x85 c　 d",
        "same",
        "same",
    ]
    texts += [
        prose(rng, 200_000),
        "o" * 50_001 + "d",
        "=" * 7777,
        "ab" * 9000,
        " " * 5000 + "x",
        "漢字仮名" * 2000,
    ]
    texts += [
        "".join(rng.choices(string.printable, k=3000)),
        "".join(rng.choices("ACGT", k=5000)),
    ]
    docs = with_conflicting_columns(corpus(spark, texts), "token_ids", "decoded")
    rows = collect_by_id(bpe.encode(docs, vocabulary, round_trip=True))
    for doc_id, (text, ids) in enumerate(
        zip(texts, encode_with_tiktoken(vocabulary, texts))
    ):
        assert (rows[doc_id].token_ids, rows[doc_id].n_tokens) == (ids, len(ids))
        assert bytes(rows[doc_id].decoded) == (text or "").encode()


def test_pretokenization_matches_tiktoken_across_code_points():
    # A prefix merges with a character's first byte only if pre-tokenization puts both in the same word.
    prefixes = "a1!"
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [
        prefix.encode() + bytes([byte])
        for prefix in prefixes
        for byte in range(0xC2, 0xF5)
    ]
    probe_vocab = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, sys.maxunicode, 97),
    ]
    texts = [
        "".join(prefix + chr(code_point) for prefix in prefixes)
        for code_point in code_points
    ]
    results = zip(
        code_points,
        encode_in_single_task(probe_vocab, texts),
        encode_with_tiktoken(probe_vocab, texts),
    )
    assert [
        hex(code_point) for code_point, ids, expected in results if ids != expected
    ] == []


def test_packed_ids_are_little_endian(spark, vocabulary):
    packed = (
        bpe.encode(corpus(spark, ["Hello world"]), vocabulary, packed=True)
        .first()
        .token_ids
    )
    assert bytes(packed) == (15496).to_bytes(4, "little") + (995).to_bytes(4, "little")


@pytest.mark.parametrize("seed", range(3))
def test_encode_supports_shuffled_ranks_and_custom_pattern(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(80)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    shuffled_vocab = bpe.Vocabulary(
        {token: rank for rank, token in enumerate(tokens)}, r"\S+ ?|\s"
    )
    texts = [
        " ".join(
            "".join(rng.choices("aaabc", k=rng.choice((4, 30, 300)))) for _ in range(9)
        )
        for _ in range(20)
    ]
    assert encode_in_single_task(shuffled_vocab, texts) == encode_with_tiktoken(
        shuffled_vocab, texts
    )


def test_encode_is_correct_after_cache_reset(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 20_000)
    rng = random.Random(1)
    with bpe._BpeEncoder(
        vocabulary.ranks, vocabulary.pattern, bpe._read_queries()
    ) as encoder:
        for text in (prose(rng, 500) for _ in range(6)):
            assert [
                encoder.encode(pa.array([text]))[0].tolist()
            ] == encode_with_tiktoken(vocabulary, [text])


def test_decode_handles_empty_null_and_invalid_sequences(spark, vocabulary):
    sequences = [[15496, 995], [], None, [15496, 99_999], [None]]
    tokens_df = spark.createDataFrame(
        list(enumerate(sequences)), "doc_id long, token_ids array<int>"
    )
    decoded = [
        row.decoded
        for row in bpe.decode(tokens_df, vocabulary).orderBy("doc_id").collect()
    ]
    assert decoded == [b"Hello world", b"", b"", None, None]


def test_handles_empty_corpus(spark, vocabulary):
    assert bpe.encode(corpus(spark, []), vocabulary).collect() == []
