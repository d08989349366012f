"""CLI entry point for ``python -m countwise`` and ``spark-submit``."""

from countwise.cli import main

if __name__ == "__main__":
    main()
