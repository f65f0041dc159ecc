"""Entry point for ``python -m holdfast.llm``: one subcommand per corpus query."""

import sys

from holdfast.catalog import discover_jobs
from holdfast.cli import main
from holdfast.llm import queries

sys.exit(
    main(
        jobs=discover_jobs(queries), about="Preparing text for language-model training."
    )
)
