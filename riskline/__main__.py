"""CLI entry point: run `python -m riskline`, or pass this file to `spark-submit`."""

from riskline.cli import main

if __name__ == "__main__":
    main()
