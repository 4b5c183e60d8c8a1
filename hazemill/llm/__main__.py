"""CLI entry point for `python -m hazemill.llm`."""

from hazemill.llm.cli import main

if __name__ == "__main__":
    main()
