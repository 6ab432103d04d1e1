"""Command-line entry point: `python -m lendlake --help`."""

from lendlake.cli import main

main()
