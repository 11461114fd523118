"""Entry point for ``python -m cartlake`` and for ``spark-submit``."""

import sys

from cartlake.cli import main

sys.exit(main())
