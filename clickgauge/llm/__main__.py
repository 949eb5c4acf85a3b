"""Entry point for ``python -m clickgauge.llm`` and ``spark-submit``."""

from clickgauge.llm.commands import main

if __name__ == "__main__":
    main()
