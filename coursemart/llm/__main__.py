"""Entry point of the corpus jobs CLI, for `python -m coursemart.llm` and `spark-submit`."""

from coursemart.llm.cli import main

if __name__ == "__main__":
    main()
