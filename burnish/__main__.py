"""CLI entry point for `python -m burnish` and spark-submit."""

import sys

from burnish.cli import main

if __name__ == "__main__":
    sys.exit(main())
