"""Entry point for ``python -m thermotide`` and ``spark-submit``."""

from thermotide.cli import main

if __name__ == "__main__":
    main()
