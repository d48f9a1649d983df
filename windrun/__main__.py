"""Entry point for `python -m windrun` and for spark-submit."""

from windrun.cli import main

if __name__ == "__main__":
    main()
