"""Entry point for ``python -m tastevin`` and ``spark-submit``."""

from tastevin.cli import main

if __name__ == "__main__":
    main()
