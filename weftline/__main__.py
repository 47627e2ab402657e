"""Entry point for ``python -m weftline`` and ``spark-submit``."""

import sys

from weftline.cli import main

if __name__ == "__main__":
    sys.exit(main())
