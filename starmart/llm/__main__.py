"""Run ``python -m starmart.llm --help``, or pass this file to ``spark-submit``."""

from starmart.llm.cli import main

main()
