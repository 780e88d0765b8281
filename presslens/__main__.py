"""CLI entry point for `python -m presslens` and spark-submit."""

from presslens.cli import main

main()
