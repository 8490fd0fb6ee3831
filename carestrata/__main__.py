"""CLI entry point for ``python -m carestrata`` and ``spark-submit``."""

import sys

from carestrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
