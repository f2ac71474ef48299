"""CLI entry point for `python -m macroledger` and spark-submit."""

import sys

from macroledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
