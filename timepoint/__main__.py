"""Entry point for ``python -m timepoint`` and ``spark-submit``."""

from timepoint.cli import main

main()
