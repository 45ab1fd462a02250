"""CLI entry point for ``python -m fleettrail`` and ``spark-submit``."""

from fleettrail.cli import main

if __name__ == "__main__":
    main()
