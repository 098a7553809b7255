"""Entry point for ``python -m fitloom`` and ``spark-submit``."""

from fitloom.cli import main

if __name__ == "__main__":
    main()
