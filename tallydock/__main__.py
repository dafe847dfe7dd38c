"""Entry point for ``python -m tallydock`` and ``spark-submit``."""

from tallydock.cli import main

if __name__ == "__main__":
    main()
