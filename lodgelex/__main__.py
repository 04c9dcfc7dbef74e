"""Entry point for ``python -m lodgelex`` and spark-submit."""

import sys

from lodgelex.cli import main

if __name__ == "__main__":
    sys.exit(main())
