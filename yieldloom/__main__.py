"""Entry point for ``python -m yieldloom`` and ``spark-submit``."""

import sys

from yieldloom.cli import main

sys.exit(main())
