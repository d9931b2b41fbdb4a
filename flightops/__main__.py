"""CLI entry point for ``python -m flightops`` and ``spark-submit``."""

import sys

from flightops.cli import main

if __name__ == "__main__":
    sys.exit(main())
