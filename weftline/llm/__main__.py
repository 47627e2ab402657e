"""Entry point for ``python -m weftline.llm`` and ``spark-submit``."""

import sys

from weftline.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
