"""Entry point for ``python -m shelfscope`` and for ``spark-submit``."""

import sys

from shelfscope.cli import main

sys.exit(main())
