"""Text preparation for LLM training: extraction, filtering, deduplication and tokenization.

Nothing else in the library imports this subpackage.

Unless documented otherwise, a ``with_*`` operator returns one output row per input row, including
duplicates, and leaves the other columns unchanged. An added column replaces any input column of
the same name, and empty input produces empty output.
"""
