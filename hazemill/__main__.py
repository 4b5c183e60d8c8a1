"""CLI entry point for `python -m hazemill` and `spark-submit`."""

from hazemill.cli import main

if __name__ == "__main__":
    main()
