"""Entry point for ``python -m vitalpanel`` and ``spark-submit``."""

from vitalpanel.cli import main

if __name__ == "__main__":
    main()
