"""CLI entry point for ``python -m aerolag`` and ``spark-submit``."""

from aerolag.cli import main

main()
