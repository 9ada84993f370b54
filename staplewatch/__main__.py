"""Entry point for ``python -m staplewatch``."""

import sys

from staplewatch.cli import main

sys.exit(main())
