"""Tests for patched frame-of-reference (PFOR) blocks and the token store built on them."""

import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.errors import MissingInputError
from holdfast.llm.inputs import BYTE_LEVEL_TOKENIZER, resolve_tokenizer_path
from holdfast.llm.patched_blocks import pack, unpack
from holdfast.llm.queries import stored_token_ids
from holdfast.llm.text_encoder import TextEncoder
from holdfast.llm.token_store import read_tokens, write_tokens
from holdfast.llm.words import WHITE_SPACE, WordCache, split_lower_case_words
from tests import support
from tests.llm import made_up
from tests.support import assert_rows_equal


@pytest.fixture(scope="module", params=[BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text()
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def tokenize_with_reference_library(docs: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    rows = []
    offset = 0
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        rows.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return rows


def test_packed_block_matches_known_bytes():
    values = np.array([1000, 1001, 1002, 1003] * 32)
    values[5] = 1001 + (300 << 2)
    blocks, offsets = pack(np.tile(values, 2))
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    exceptions = bytes([5]) + (300).to_bytes(2, "little")
    assert blocks == 2 * (header + bytes([0b11100100]) * 32 + exceptions)
    assert offsets.tolist() == [0, 42]


@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([0.01, 0.5, 0.9, 1]),
    st.integers(0),
)
@settings(deadline=None)
def test_pack_unpack_round_trips_any_range(count, bit_width, percentile, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**bit_width, count)
    values[rng.random(count) < 0.03] = 2**32 - 1
    start, stop = sorted(rng.integers(0, count + 1, 2))
    packed = pack(values, percentile)
    assert unpack(*packed, 0, count).tolist() == values.tolist()
    assert unpack(*packed, start, stop).tolist() == values[start:stop].tolist()


FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000aé1.,漢😀",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_full_word_cache_retains_earliest_entries():
    calls = []

    def compute_lengths(words: list[bytes]) -> list[int]:
        calls.append(words)
        return list(map(len, words))

    cache = WordCache(compute_lengths, 4)
    words = split_lower_case_words(pa.array(["a bb ccc d"]), WHITE_SPACE)
    assert cache.results(words) == cache.results(words) == [1, 2, 3, 1]
    assert calls[1] == [b"ccc", b"d"]


def test_stored_tokens_match_reference_in_doc_id_order(spark, varied_texts, tmp_path):
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(varied_texts)]
    docs = made_up.table(spark, rows).selectExpr("*", "'x' AS start", "'y' AS shard")
    with support.settings(spark, support.CLUSTER_LIKE_CONF):
        write_tokens(docs, str(tmp_path), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    expected = tokenize_with_reference_library(rows)
    assert (
        len(json.loads((tmp_path / "manifest.json").read_text())["shard_starts"]) == 8
    )
    assert_rows_equal(read_tokens(spark, str(tmp_path)), expected)
    assert_rows_equal(
        read_tokens(spark, str(tmp_path), [7, 90]), [expected[10], expected[93]]
    )


@pytest.mark.parametrize("texts", [made_up.EDGE_CASE_TEXTS, []])
def test_stored_token_checksums_match_reference(spark, tmp_path, texts):
    result = stored_token_ids(spark, made_up.write_corpus(tmp_path, enumerate(texts)))
    assert_rows_equal(
        result,
        [
            (*row[:3], zlib.crc32(row[3]))
            for row in tokenize_with_reference_library(enumerate(texts))
        ],
    )


def test_reading_incomplete_store_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_tokens(spark, str(tmp_path))
