"""CLI entry point for ``python -m racklake`` and ``spark-submit``."""

from racklake.cli import main

if __name__ == "__main__":
    main()
