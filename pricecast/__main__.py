"""Entry point for ``python -m pricecast`` and ``spark-submit``."""

from pricecast.cli import main

if __name__ == "__main__":
    main()
