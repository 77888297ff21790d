"""CLI entry point for ``python -m zonetrail`` and ``spark-submit``."""

import sys

from zonetrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
