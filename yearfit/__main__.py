"""Entry point for ``python -m yearfit`` and for ``spark-submit``."""

from yearfit.cli import main

if __name__ == "__main__":
    main()
