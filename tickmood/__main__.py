"""CLI entry point for ``python -m tickmood`` and ``spark-submit tickmood/__main__.py``."""

import sys

from tickmood.cli import main

sys.exit(main())
