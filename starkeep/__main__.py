"""CLI entry point. Run with `python -m starkeep` or pass this file to spark-submit."""

import sys

from starkeep.cli import main

sys.exit(main())
