"""Entry point for ``python -m nightbook`` and ``spark-submit``."""

from nightbook.cli import main

main()
