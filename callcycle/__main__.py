"""CLI entry point for ``python -m callcycle`` and ``spark-submit``."""

import sys

from callcycle.cli import main

if __name__ == "__main__":
    sys.exit(main())
