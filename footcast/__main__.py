"""Entry point for ``python -m footcast`` and ``spark-submit``."""

from footcast.cli import main

if __name__ == "__main__":
    main()
