"""CLI entry point for `python -m jetstrata` and `spark-submit`."""

from jetstrata.cli import main

if __name__ == "__main__":
    main()
