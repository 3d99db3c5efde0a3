"""CLI entry point for ``python -m wagemill`` and ``spark-submit``."""

import sys

from wagemill.cli import main

sys.exit(main())
