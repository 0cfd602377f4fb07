"""CLI entry point for ``python -m tillhouse`` and spark-submit."""

from tillhouse.cli import main

main()
