"""Entry point for ``python -m firmfold``."""

import sys

from firmfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
