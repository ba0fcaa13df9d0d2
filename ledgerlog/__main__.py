"""CLI entry point. Run with ``python -m ledgerlog``, or pass this file to spark-submit."""

import sys

from ledgerlog.cli import main

if __name__ == "__main__":
    sys.exit(main())
