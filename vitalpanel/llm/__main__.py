"""CLI entry point for the corpus queries: ``python -m vitalpanel.llm QUERY DATA_FOLDER``."""

from vitalpanel.cli import main
from vitalpanel.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
