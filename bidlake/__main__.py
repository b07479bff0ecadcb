"""CLI entry point: ``python -m bidlake --help``."""

import sys

from bidlake.cli import main

sys.exit(main())
