"""CLI entry point for ``python -m leadgrid`` and ``spark-submit``."""

import sys

from leadgrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
