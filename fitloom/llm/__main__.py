"""Command-line interface for corpus jobs: ``python -m fitloom.llm JOB --input DATA_DIR --output OUTPUT_DIR``."""

from fitloom import llm
from fitloom.cli import main

if __name__ == "__main__":
    main(packages=[llm])
