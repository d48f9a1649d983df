"""CLI entry point for the text processing jobs: `python -m windrun.llm JOB DATA_DIR [options]`."""

from windrun.cli import main
from windrun.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
