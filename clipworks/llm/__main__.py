"""CLI entry point: ``python -m clipworks.llm <query> --data-dir <corpus> [--save <folder>]``."""

from clipworks.cli import main
from clipworks.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
