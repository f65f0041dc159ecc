"""Tests for the five-stage pipeline that turns documents into tokens."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from holdfast.llm.inputs import SENTENCE_PIECE_MODEL, resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_TEXTS, words, write_corpus
from tests.support import assert_rows_equal

COLLIDING_COLUMNS = dict.fromkeys(
    ["score", "rest", "spans", "ids", "component_id", "n_removed_lines"], "x"
)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    story, essay, report, note, footer, benchmark_text = (
        " ".join(words(rng, count)) for count in (200, 100, 20_000, 30, 8, 20)
    )
    texts = {
        1: f"{story}\n{footer}",
        2: None,
        3: "12 34",
        4: "",
        5: f"{essay}\n{footer.upper()}!",
        6: story,
        7: story.replace(" ", "\n", 60).replace("\n", " ", 59) + " indeed",
        8: f"{note} {benchmark_text}",
        9: f"{benchmark_text} {report}",
        None: "a document without an id",
    }
    corpus_dir = write_corpus(
        tmp_path,
        [*texts.items(), (5, texts[5])],
        [(1, benchmark_text)],
        **COLLIDING_COLUMNS,
    )
    tokens = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"))

    input_dtypes = spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
    expected_ids_by_stage = [
        [1, 5, 5, 6, 7, 8, 9],
        [1, 5, 5, 7, 8, 9],
        [1, 5, 8, 9],
        [1, 5, 9],
    ]
    for (stage_name, _), doc_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert stage_df.dtypes == input_dtypes
        expected = [
            (doc_id, *COLLIDING_COLUMNS.values()) for doc_id in [*doc_ids, None]
        ]
        assert_rows_equal(stage_df.select("doc_id", *COLLIDING_COLUMNS), expected)

    final_texts = {1: texts[1], 5: essay, 9: f" {report}", None: texts[None]}
    assert_rows_equal(
        stage_df.select("text", "n_chars"),
        [(text, len(text)) for text in final_texts.values()],
    )
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCE_PIECE_MODEL)
    )
    expected = [
        (doc_id, tokenizer.encode(text), True) for doc_id, text in final_texts.items()
    ]
    assert_rows_equal(tokens.select("doc_id", "ids", "round_trip"), expected)


def test_removes_near_duplicate_with_edits_in_several_lines(spark, tmp_path):
    rng = random.Random(1)
    original, unrelated = ([words(rng, 30) for _ in range(10)] for _ in range(2))
    near_duplicate = [list(line) for line in original]
    for line in near_duplicate[::2]:
        line[15:16] = words(rng, 1)
    texts = [
        "\n".join(map(" ".join, lines))
        for lines in (original, near_duplicate, unrelated)
    ]
    tokens = corpus_pipeline.run(spark, write_corpus(tmp_path, enumerate(texts)))

    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCE_PIECE_MODEL)
    )
    expected = [(doc_id, tokenizer.encode(texts[doc_id])) for doc_id in (0, 2)]
    assert_rows_equal(tokens.select("doc_id", "ids"), expected)


@pytest.mark.parametrize(
    ("stage", "dropped", "copies"),
    [
        (corpus_pipeline.keep_known_languages, {0, 1, 2, 3, 5}, 2),
        (corpus_pipeline.remove_repeated_lines, {7}, 2),
        (corpus_pipeline.remove_near_duplicates, {7}, 1),
        (corpus_pipeline.remove_benchmark_text, {6, 7}, 2),
        (corpus_pipeline.encode_pieces, set(), 2),
    ],
)
def test_each_stage_handles_edge_cases_and_duplicate_rows(
    spark, tmp_path, stage, dropped, copies
):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, " ".join(words(random.Random(0), 30_000))])
    )
    extra_cols = COLLIDING_COLUMNS | {"lang": pa.scalar(None, pa.string())}
    corpus_dir = write_corpus(
        tmp_path, rows * 2, [(None, "two words"), (1, None)], **extra_cols
    )
    result = stage(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert_rows_equal(
        result.select("doc_id"),
        [(doc_id,) for doc_id, _ in rows if doc_id not in dropped] * copies,
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
