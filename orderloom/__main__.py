"""CLI entry point for ``python -m orderloom`` and ``spark-submit``."""

from orderloom.cli.main import main

if __name__ == "__main__":
    main()
