"""Entry point for `python -m postloom` and spark-submit."""

from postloom.cli import main

main()
