"""Entry point for ``python -m kinoptic`` and ``spark-submit``."""

from kinoptic.cli import main

if __name__ == "__main__":
    main()
