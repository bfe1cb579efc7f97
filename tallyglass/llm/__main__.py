"""Entry point for ``python -m tallyglass.llm``."""

from tallyglass.llm.jobs import main

if __name__ == "__main__":
    main()
