"""Entry point for running the corpus CLI with ``python -m tidemark.llm``."""

from tidemark.llm.cli import main

if __name__ == "__main__":
    main()
