"""Command-line entry point."""

from salesmill.cli import main

if __name__ == "__main__":
    main()
