"""Entry point for ``python -m scoremill`` and ``spark-submit``."""

import sys

from scoremill.cli import main

if __name__ == "__main__":
    sys.exit(main())
