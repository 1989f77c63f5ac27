"""Entry point for ``python -m billweave`` and ``spark-submit``."""

from billweave.cli import main

main()
