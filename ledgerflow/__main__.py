"""CLI entry point for `python -m ledgerflow` and `spark-submit`."""

from ledgerflow.cli import main

main()
