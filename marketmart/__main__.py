"""CLI entry point for `python -m marketmart` and `spark-submit`."""

import sys

from marketmart.cli import main

sys.exit(main())
