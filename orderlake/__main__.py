"""Entry point for ``python -m orderlake`` and ``spark-submit``."""

import sys

from orderlake.cli import main

sys.exit(main())
