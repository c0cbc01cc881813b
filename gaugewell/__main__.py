"""CLI entry point for ``python -m gaugewell`` and ``spark-submit``."""

import sys

from gaugewell.cli import main

if __name__ == "__main__":
    sys.exit(main())
