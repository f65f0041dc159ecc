"""Entry point for ``python -m holdfast`` and ``spark-submit``."""

import sys

from holdfast.cli import main

sys.exit(main())
