"""Entry point for ``python -m trackcast``."""

from trackcast.cli import main

if __name__ == "__main__":
    main()
