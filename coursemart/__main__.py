"""CLI entry point for `python -m coursemart` and `spark-submit`."""

import sys

from coursemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
