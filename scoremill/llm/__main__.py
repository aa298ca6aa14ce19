"""Entry point for ``python -m scoremill.llm`` and application file for ``spark-submit``."""

import sys

from scoremill.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
