"""Entry point for ``python -m ledgermart``."""

import sys

from ledgermart.cli import main

if __name__ == "__main__":
    sys.exit(main())
