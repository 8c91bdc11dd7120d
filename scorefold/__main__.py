"""Entry point for ``python -m scorefold`` and ``spark-submit``."""

from scorefold.cli import main

if __name__ == "__main__":
    main()
