"""Entry point for ``spark-submit``. Accepts the same arguments as the ``larderlake`` CLI."""

from larderlake.cli import main

if __name__ == "__main__":
    main()
