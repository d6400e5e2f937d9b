"""Command-line entry point. See ``python -m paireval --help``."""

import sys

from paireval.cli import main

sys.exit(main())
