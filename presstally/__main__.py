"""Entry point for `python -m presstally` and for `spark-submit`."""

from presstally.cli import main

if __name__ == "__main__":
    main()
