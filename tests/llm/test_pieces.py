"""Test token IDs and counts against the SentencePiece library, for BPE and unigram models."""

import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from holdfast.errors import UnusableDataError
from holdfast.llm.inputs import SENTENCE_PIECE_MODEL, resolve_tokenizer_path
from holdfast.llm.piece_model import PieceModel
from holdfast.llm.sentence_pieces import (
    PieceCodec,
    encode_sorted_words,
    with_decoded_text,
    with_piece_ids,
)
from holdfast.llm.token_counts import PrefixTrie, with_token_counts
from tests.llm.made_up import table, build_unigram_model
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram with bytes"])
def model_file(request, tmp_path_factory) -> str:
    if request.param == "bpe":
        return resolve_tokenizer_path(SENTENCE_PIECE_MODEL)
    rng = random.Random(0)
    pieces = [
        "".join(chars) for n in (0, 1, 2) for chars in product("▁abté", *["abte"] * n)
    ]
    # Multiples of 1/16 sum exactly, so ties do not depend on floating-point precision.
    scores = {piece: -rng.randint(16, 160) / 16 for piece in pieces}
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(
        build_unigram_model(scores, byte_fallback="bytes" in request.param)
    )
    return str(path)


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel(Path(model_file).read_bytes())


@pytest.fixture(scope="module")
def codec(model) -> PieceCodec:
    return PieceCodec(model)


FRAGMENTS = [*"abteé \n\t1.=▁漢𐍈", " " * 7, "the", "ing", "tion", "===", "aaaa"]


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(deadline=None, max_examples=200)
def test_encode_and_decode_match_sentencepiece(model, codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == model.processor.encode(texts, num_threads=1)
    assert codec.decode(ids) == [
        model.processor.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_dataframe_ids_and_counts_match_sentencepiece(spark, model_file, varied_texts):
    processor = SentencePieceProcessor(model_file=model_file)
    rows = [*enumerate(varied_texts), (None, "twice"), (None, "twice")]
    docs = table(spark, rows).selectExpr("*", "'x' AS n_tokens", "'y' AS ids")
    expected = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    assert_rows_equal(
        with_piece_ids(docs, model_file).select("doc_id", "ids"), expected
    )
    token_counts = with_token_counts(docs, model_file).select("doc_id", "n_tokens")
    assert_rows_equal(token_counts, [(doc_id, len(ids)) for doc_id, ids in expected])


def test_encode_decode_round_trip(spark, varied_texts):
    model_file = resolve_tokenizer_path(SENTENCE_PIECE_MODEL)
    encoded = with_piece_ids(
        table(spark, enumerate([*varied_texts, "a▁mark"])), model_file
    )
    decoded = with_decoded_text(encoded, model_file).select("decoded", "round_trip")
    assert_rows_equal(
        decoded, [*[(text or "", True) for text in varied_texts], ("a mark", False)]
    )


def test_decodes_edge_case_ids(spark):
    cases = [
        (None, ""),
        ([], ""),
        ([1, 264, 2], "a"),
        ([264, None, -1], "a ⁇  ⁇ "),
        ([258], "\ufffd"),
    ]
    df = spark.createDataFrame([case[:1] for case in cases], "ids array<int>")
    assert_rows_equal(
        with_decoded_text(df, resolve_tokenizer_path(SENTENCE_PIECE_MODEL)), cases
    )


@pytest.mark.parametrize("operator", [with_piece_ids, with_token_counts])
def test_handles_empty_input_and_does_not_shuffle(spark, operator):
    empty_df = spark.createDataFrame([], "text string")
    result = operator(empty_df, resolve_tokenizer_path(SENTENCE_PIECE_MODEL))
    assert result.collect() == [] and "Exchange" not in get_physical_plan(result)


def test_each_shared_prefix_is_scored_once(monkeypatch):
    model = PieceModel(
        build_unigram_model(
            {"a": -1, "b": -1, "c": -1, "ab": -1.5, "bc": -1, "abc": -3}
        )
    )
    scored_suffixes, extend = [], model.extend
    monkeypatch.setattr(
        model,
        "extend",
        lambda path, suffix: (scored_suffixes.append(suffix), extend(path, suffix)),
    )
    trie = PrefixTrie(model)
    assert [trie.insert(word) for word in ("abc", "ab", "abb", "abc")] == [2, 1, 2, 2]
    assert len(trie) == 4 and scored_suffixes == ["abc", "", "b", ""]
    scored_suffixes.clear()
    ids = encode_sorted_words(model, [b"ab", b"abb", b"abc"])
    assert [list(packed_ids[::4]) for packed_ids in ids] == [[4], [4, 2], [1, 5]]
    assert scored_suffixes == ["ab", "b", "c"]


def test_rejects_pieces_that_cross_word_boundaries():
    with pytest.raises(UnusableDataError):
        PieceModel(build_unigram_model({"a": -1, "a▁a": -1}))
