"""Entry point of ``python -m offerloom``."""

from offerloom.cli import main

main()
