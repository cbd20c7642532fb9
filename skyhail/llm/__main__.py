"""Command-line entry point for the corpus operators: ``python -m skyhail.llm``."""

from skyhail.cli import main
from skyhail.llm.jobs import COMMANDS

if __name__ == "__main__":
    main(jobs=COMMANDS, program="skyhail.llm")
