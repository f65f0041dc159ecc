"""Read corpus tables and locate tokenizer vocabulary files.

A corpus directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import MissingInputError
from holdfast.sources import files
from holdfast.sources.tables import get_table_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory."""
    path = get_table_path(data_dir, name)
    files.require_exists(spark, path)
    return spark.read.parquet(path)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory or not Path(directory, name).is_file():
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))
