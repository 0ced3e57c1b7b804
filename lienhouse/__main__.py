"""Entry point for `python -m lienhouse` and spark-submit."""

import sys

from lienhouse.cli import main

sys.exit(main())
