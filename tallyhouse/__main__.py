"""CLI entry point: ``python -m tallyhouse`` or ``spark-submit tallyhouse/__main__.py``."""

from tallyhouse.cli import main

if __name__ == "__main__":
    main()
