"""CLI entry point: ``python -m tidemark`` or ``spark-submit tidemark/__main__.py``."""

import sys

from tidemark.cli import main

if __name__ == "__main__":
    sys.exit(main())
