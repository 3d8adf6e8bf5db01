"""Command-line entry point for the corpus jobs: ``python -m wardrisk.llm JOB DATA_DIR [options]``."""

from wardrisk.cli import main
from wardrisk.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
