"""CLI entry point for ``python -m karmalens`` and ``spark-submit``."""

from karmalens.cli import main

if __name__ == "__main__":
    main()
