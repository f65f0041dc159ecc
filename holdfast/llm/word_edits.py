"""Edit similarity of word sequences, with SQL functions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# For the edit distance a word is one of these code points, which lie below the surrogates.
_SYMBOL_CODE_POINTS = range(0x1000, 0xD800)


def allowed_edits(n_words: Column, percent: int) -> Column:
    """How many edits may lie between similar sequences, the longer of which has ``n_words``."""
    return F.floor(n_words * (100.0 - percent) / 100).cast("int")


def spelt(words: Column) -> Column:
    """A sequence with one character per word, so that ``levenshtein`` counts edits of words."""
    codes = F.transform(
        words,
        lambda word: F.hex(
            F.pmod(F.hash(word), F.lit(len(_SYMBOL_CODE_POINTS)))
            + _SYMBOL_CODE_POINTS.start
        ),
    )
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def is_within(left: Column, right: Column, edits: Column) -> Column:
    """Whether two ``spelt`` sequences are at most so many ``edits`` apart."""
    return F.call_function("levenshtein", left, right, edits) >= 0
