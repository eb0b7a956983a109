"""CLI entry point for `python -m crowdtape` and `spark-submit`."""

from crowdtape.cli import main

if __name__ == "__main__":
    main()
