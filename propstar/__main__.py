"""Entry point of ``python -m propstar``."""

from propstar.cli import main

if __name__ == "__main__":
    main()
