"""Entry point for ``python -m curvewatch`` and for ``spark-submit``."""

import sys

from curvewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
