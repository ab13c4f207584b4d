"""Test byte-level BPE against tiktoken IDs and tokenizer offsets, and with encode/decode round trips."""

import random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from costloom.llm.byte_bpe import MULTILINGUAL_RANKS, ByteBpe, decode, encode
from tests.llm.brute_force import load_tiktoken_encoding
from tests.llm.samples import documents, edge_case_rows

FRAGMENTS = [*"    \n\n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000'!-0٣éßà語😀\u0301\x00"]
FRAGMENTS += ["'s", "'ll", "the", "aaa", "<|endoftext|>"]


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random texts that stress the split boundaries of the pre-tokenization regex."""
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load()


@pytest.mark.parametrize(
    ("name", "ranks"),
    [(MULTILINGUAL_RANKS,) * 2, ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken")],
)
def test_token_ids_match_tiktoken(name, ranks):
    reference = load_tiktoken_encoding(ranks)
    rng = random.Random(0)
    texts = generate_fuzz_texts(3000) + [
        reference.decode(rng.choices(range(50_000), k=30)) for _ in range(1000)
    ]
    assert ByteBpe.load(name).encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_text_without_spaces_is_tokenized_in_small_batches(bpe):
    rng = random.Random(0)
    spy = Mock(wraps=bpe.tokenizer)
    texts = ["".join(rng.choices("語言模型的文本，。", k=1000)) for _ in range(200)]
    actual = bpe._replace(tokenizer=spy).encode(pa.array(texts)).to_pylist()
    assert actual == list(
        map(load_tiktoken_encoding(MULTILINGUAL_RANKS).encode_ordinary, texts)
    )
    assert (
        max(
            len("".join(call.args[0][0]).encode())
            for call in spy.encode_batch_fast.call_args_list
        )
        < 64 << 10
    )


def test_offsets_match_tokenizer_offsets(bpe):
    texts = pa.array(generate_fuzz_texts(500))[3:]
    starts, stops = (
        offsets.to_pylist() for offsets in bpe.offsets(texts, bpe.encode(texts))
    )
    expected = [
        encoding.offsets for encoding in bpe.tokenizer.encode_batch(texts.to_pylist())
    ]
    assert [
        list(zip(*bounds, strict=True)) for bounds in zip(starts, stops, strict=True)
    ] == expected


def test_edge_case_rows_round_trip(spark, bpe):
    result = decode(
        encode(documents(spark, edge_case_rows(), "ids", "decoded", "tokens"), bpe), bpe
    ).collect()
    texts = [row[1] or "" for row in edge_case_rows()]
    assert [row.ids for row in result] == list(
        map(load_tiktoken_encoding(MULTILINGUAL_RANKS).encode_ordinary, texts)
    )
    assert [(row.decoded, max(row.stops, default=0), row.tokens) for row in result] == [
        (text, len(text), "tokens") for text in texts
    ]


def test_decode_handles_truncated_utf8_and_invalid_ids(spark, bpe):
    ids = bpe.encode(pa.array(["a𒀀"]))[0].as_py()
    ids_df = spark.createDataFrame(
        zip([ids, ids[:-1], [], None, [None], [-1], [10**6]]), "ids array<int>"
    )
    result = decode(ids_df, bpe).collect()
    assert [row.decoded for row in result] == [
        "a𒀀",
        "a\ufffd",
        "",
        None,
        None,
        None,
        None,
    ]
    assert result[1].decoded_bytes == "a𒀀".encode()[:-1]


def test_empty_table(spark, bpe):
    assert decode(encode(documents(spark, []), bpe), bpe).collect() == []
