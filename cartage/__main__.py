"""Entry point for ``python -m cartage`` and ``spark-submit``."""

from cartage.cli import main

if __name__ == "__main__":
    main()
