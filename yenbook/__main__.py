"""CLI entry point. Run ``python -m yenbook --help``, or pass this file to ``spark-submit``."""

from yenbook.cli import main

if __name__ == "__main__":
    main()
