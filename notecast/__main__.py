"""CLI entry point for ``python -m notecast`` and ``spark-submit``."""

import sys

from notecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
