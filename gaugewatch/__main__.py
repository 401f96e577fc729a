"""Command-line entry point for ``python -m gaugewatch`` and ``spark-submit``."""

from gaugewatch.cli import main

if __name__ == "__main__":
    main()
