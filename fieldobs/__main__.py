"""CLI entry point for ``python -m fieldobs`` and ``spark-submit``."""

import sys

from fieldobs.cli import main

if __name__ == "__main__":
    sys.exit(main())
