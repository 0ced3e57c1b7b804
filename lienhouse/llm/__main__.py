"""Entry point for `python -m lienhouse.llm` and spark-submit."""

import sys

from lienhouse.llm.commands import main

sys.exit(main())
