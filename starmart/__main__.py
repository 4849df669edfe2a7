"""Run ``python -m starmart --help``, or pass this file to ``spark-submit``."""

import sys

from starmart.cli import main

sys.exit(main())
