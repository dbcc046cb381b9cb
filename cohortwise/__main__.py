"""Run the CLI with ``python -m cohortwise``, or by passing this file to ``spark-submit``."""

import sys

from cohortwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
