"""Entry point for ``python -m stratamart`` and for spark-submit."""

import sys

from stratamart.cli import main

if __name__ == "__main__":
    sys.exit(main())
