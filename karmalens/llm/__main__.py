"""Entry point for corpus jobs, run with ``python -m karmalens.llm`` or ``spark-submit``."""

from karmalens.llm.cli import main

if __name__ == "__main__":
    main()
