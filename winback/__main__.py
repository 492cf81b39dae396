"""Entry point for ``python -m winback`` and ``spark-submit``."""

from winback.cli import main

if __name__ == "__main__":
    main()
