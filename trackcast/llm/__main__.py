"""Entry point for ``python -m trackcast.llm``."""

from trackcast.llm.cli import main

if __name__ == "__main__":
    main()
