"""Entry point for ``spark-submit``. Accepts the same arguments as ``python -m trackcast``."""

from trackcast.cli import main

if __name__ == "__main__":
    main()
