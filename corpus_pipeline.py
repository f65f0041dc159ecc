"""Five-stage pipeline from raw documents to training tokens, built on ``holdfast.llm`` operators.

Each stage takes the session, the previous stage's output and the corpus directory. All stages but
the last preserve their input columns, including extra columns of any name. Nulls in ``lang``,
``source`` or ``n_chars`` do not affect filtering, and empty input produces empty output.
"""

import logging
import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import with_benchmark_hits, remove_spans
from holdfast.llm.inputs import (
    SENTENCE_PIECE_MODEL,
    read_corpus_table,
    resolve_tokenizer_path,
)
from holdfast.llm.jaccard_join import drop_near_duplicates
from holdfast.llm.language import learn_profiles, with_language
from holdfast.llm.line_dedup import drop_duplicate_lines
from holdfast.llm.sentence_pieces import with_piece_ids
from holdfast.llm.shingles import SimilarityConfig
from holdfast.runtime import build_session, resolve_output_dir
from holdfast.sources.tables import overwrite_table

logger = logging.getLogger("holdfast.corpus_pipeline")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))


def _unpack_metadata(
    packed_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of ``docs`` from the packed struct, applying any overrides."""
    columns = {name: F.col("rest")[name] for name in docs.columns}
    columns |= {"text": F.col("text"), **overrides}
    return packed_df.select(*[columns[name].alias(name) for name in docs.columns])


def _unpack_with_updated_length(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return _unpack_metadata(packed_df, docs, n_chars=F.length("text").cast("long"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match no language labelled in ``docs``."""
    classified_df = with_language(_pack_metadata(docs), learn_profiles(docs))
    return _unpack_metadata(classified_df.filter("accepted"), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first; drop documents this makes blank."""
    deduped_df = drop_duplicate_lines(_pack_metadata(docs))
    should_keep = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    return _unpack_with_updated_length(deduped_df.filter(should_keep), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster at 80% Jaccard similarity on five-word shingles.

    Duplicate rows are kept once. Documents with no words or no id never match and are retained.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove matching benchmark spans from the rest."""
    hits_df = with_benchmark_hits(
        _pack_metadata(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    clean_text = remove_spans(F.col("text"), F.col("spans"))
    return _unpack_with_updated_length(
        hits_df.filter("NOT contaminated").withColumn("text", clean_text), docs
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids with a round-trip check. Null texts have no ids."""
    encoded_df = with_piece_ids(docs, resolve_tokenizer_path(SENTENCE_PIECE_MODEL))
    return encoded_df.select(
        "doc_id", "lang", "source", "ids", "n_tokens", "round_trip"
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, saving each as Parquet under its name and reloading it."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), output_root, name)
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s kept %d documents", name, docs.count())
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py CORPUS_DIR OUTPUT_DIR")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    run(build_session("corpus pipeline"), *sys.argv[1:])
