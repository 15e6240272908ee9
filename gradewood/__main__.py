"""CLI entry point: run `python -m gradewood`, or pass this file to `spark-submit`."""

import sys

from gradewood.cli import main

if __name__ == "__main__":
    sys.exit(main())
