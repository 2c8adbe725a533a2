"""Entry point for ``python -m clicktally`` and ``spark-submit``."""

from clicktally.cli import main

if __name__ == "__main__":
    main()
