"""CLI entry point: ``python -m demandloom --help``."""

import sys

from demandloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
