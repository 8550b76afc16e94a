"""CLI entry point. Run ``python -m milepost``, or pass this file to ``spark-submit``."""

from milepost.cli import main

if __name__ == "__main__":
    main()
