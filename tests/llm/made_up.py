"""Test texts and models. All are synthetic, including the malformed ones."""

import random
import struct
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "a",
    "12 34 !!",
    "Two words",
    "two  WORDS\n",
    "  leading and trailing   blanks  \n\n next\tline's it'll 3.14",
    "ÉCOLE école Straße İstanbul ǅ",
    "no\u00a0break\u00a0 em\u2003 wide\u3000 \u0085 next\u2028line",
    "漢字かな 😀👍🏽 𐍈 e\u0301",
    "nul\0inside \x1c\x7f <|endoftext|> <s> a|b #1 $5 50% <&> *",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "la " * 30,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    letters = "abcdefghiklmnoprstuw"
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy with up to ``n_edits`` random word substitutions, insertions or deletions."""
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def table(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) rows."""
    return spark.createDataFrame(_to_arrow_table(rows, id_col)).repartition(3)


def _to_arrow_table(rows: Iterable[tuple], id_col: str) -> pa.Table:
    records = [{id_col: row_id, "text": text} for row_id, text in rows]
    return pa.Table.from_pylist(
        records, pa.schema({id_col: pa.int64(), "text": pa.string()})
    )


def write_corpus(
    corpus_dir: Path, docs: Iterable[tuple], items: Iterable[tuple] = (), **extra_cols
) -> str:
    """Write English-labelled documents with constant ``extra_cols``, and a benchmark, to Parquet."""
    docs_table = _to_arrow_table(docs, "doc_id")
    constants = {
        "lang": "en",
        "source": pa.scalar(None, pa.string()),
        "n_chars": -1,
    } | extra_cols
    for name, value in constants.items():
        docs_table = docs_table.append_column(name, pa.repeat(value, len(docs_table)))
    pq.write_table(docs_table, corpus_dir / "documents.parquet")
    pq.write_table(_to_arrow_table(items, "item_id"), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def build_unigram_model(
    scores: Mapping[str, float], byte_fallback: bool = False
) -> bytes:
    """Serialise a SentencePiece unigram model with the given piece scores and no normalisation."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        text_and_score = (
            encode_field(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        )
        return encode_field(1, text_and_score + bytes([24, piece_type]))

    byte_pieces = [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    normal_pieces = [encode_piece(text, score, 1) for text, score in scores.items()]
    trainer = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    normalizer = encode_field(3, encode_field(1, b"identity") + b"\x18\x01\x20\x00")
    return b"".join(
        [encode_piece("<unk>", 0, 2), *byte_pieces, *normal_pieces, trainer, normalizer]
    )
