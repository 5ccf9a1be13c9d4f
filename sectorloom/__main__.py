"""Entry point for ``python -m sectorloom``."""

from sectorloom.cli import main

main()
