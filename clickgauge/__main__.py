"""CLI entry point: ``python -m clickgauge`` or ``spark-submit clickgauge/__main__.py``."""

from clickgauge.cli import main

if __name__ == "__main__":
    main()
