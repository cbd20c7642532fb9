"""CLI entry point for ``python -m skyhail`` and ``spark-submit``."""

from skyhail.cli import main

if __name__ == "__main__":
    main()
