"""Entry point for `python -m brokerbook` and spark-submit."""

import sys

from brokerbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
