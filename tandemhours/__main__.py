"""CLI entry point. Run ``python -m tandemhours`` or pass this file to ``spark-submit``."""

import sys

from tandemhours.cli import main

if __name__ == "__main__":
    sys.exit(main())
