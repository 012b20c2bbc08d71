"""Entry point for ``python -m duebook`` and ``spark-submit``."""

from duebook.cli import main

main()
