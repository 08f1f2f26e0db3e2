"""Entry point for ``python -m starsouk`` and ``spark-submit``."""

import sys

from starsouk.cli import main

sys.exit(main())
