"""Entry point for ``python -m tallyglass`` and ``spark-submit``."""

from tallyglass.cli import main

if __name__ == "__main__":
    main()
