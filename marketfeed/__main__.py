"""Entry point for `python -m marketfeed` and `spark-submit`."""

import sys

from marketfeed.cli import main

if __name__ == "__main__":
    sys.exit(main())
