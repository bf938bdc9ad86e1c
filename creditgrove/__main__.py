"""CLI entry point for ``python -m creditgrove`` and ``spark-submit``."""

from creditgrove.cli import main

if __name__ == "__main__":
    main()
