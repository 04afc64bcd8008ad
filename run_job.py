"""Entry point for ``spark-submit``, which needs a script. Takes the same arguments as ``python -m hubscape``."""

from hubscape.cli import main

if __name__ == "__main__":
    main()
