"""Entry point for ``python -m lotwise.llm`` and ``spark-submit``."""

import sys

from lotwise.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
