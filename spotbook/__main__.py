"""Entry point for ``python -m spotbook`` and ``spark-submit``."""

from spotbook.cli import main

if __name__ == "__main__":
    main()
