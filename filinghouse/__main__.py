"""Entry point for ``python -m filinghouse`` and ``spark-submit``."""

import sys

from filinghouse.cli import main

sys.exit(main())
