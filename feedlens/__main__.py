"""Entry point for `python -m feedlens` and spark-submit."""

import sys

from feedlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
