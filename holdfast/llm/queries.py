"""Queries that apply each text operator to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import with_benchmark_hits
from holdfast.llm.inputs import (
    BYTE_LEVEL_TOKENIZER,
    SENTENCE_PIECE_MODEL,
    read_corpus_table,
    resolve_tokenizer_path,
)
from holdfast.llm.jaccard_join import find_similar_groups
from holdfast.llm.language import learn_profiles, with_language
from holdfast.llm.line_dedup import drop_duplicate_lines
from holdfast.llm.page_difference import extract_main_text
from holdfast.llm.quality import STYLE_RULES, with_quality_verdict, with_text_metrics
from holdfast.llm.sentence_pieces import with_piece_ids
from holdfast.llm.shingles import SimilarityConfig
from holdfast.llm.token_counts import with_token_counts
from holdfast.llm.token_store import read_tokens, write_tokens
from holdfast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    create_rules_df,
    with_url_verdict,
)
from holdfast.runtime import resolve_output_dir
from holdfast.sources import files

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the 25% ``held_out`` split."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = with_language(
        docs_df, learn_profiles(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its site's template and other boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to ``token_ids``, read them back and return their checksums."""
    tokens_path = files.join(resolve_output_dir(spark, output_dir), "token_ids")
    docs_df = read_corpus_table(spark, data_dir, "documents")
    write_tokens(
        docs_df,
        tokens_path,
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir),
    )
    tokens_df = read_tokens(spark, tokens_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    hits_df = with_benchmark_hits(
        docs_df, read_corpus_table(spark, data_dir, "benchmark")
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking at 90% Jaccard similarity of three-word shingles."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return find_similar_groups(docs_df, SimilarityConfig(words=3, percent=90))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts_df = with_url_verdict(pages_df, create_rules_df(spark, URL_RULES))
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the pre-tokens and SentencePiece tokens in each document."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    counts_df = with_token_counts(
        docs_df, resolve_tokenizer_path(SENTENCE_PIECE_MODEL, tokenizer_dir)
    )
    return counts_df.select("doc_id", "n_pre_tokens", "n_tokens")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated_df = drop_duplicate_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select("doc_id", "text", "n_removed_lines")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the base and style rules."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    verdicts_df = with_text_metrics(with_quality_verdict(docs_df, STYLE_RULES))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    passes_all_rules = F.col("kept") & ~F.col("base_failed")
    return verdicts_df.select(
        "doc_id", *metric_cols, "base_failed", passes_all_rules.alias("kept")
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    encoded_df = with_piece_ids(
        docs_df, resolve_tokenizer_path(SENTENCE_PIECE_MODEL, tokenizer_dir)
    )
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trip")
