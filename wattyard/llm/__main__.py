"""CLI for the corpus operators: ``python -m wattyard.llm NAME --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from wattyard.llm import queries
from wattyard.session import build_session

QUERIES = (
    queries.main_texts,
    queries.languages,
    queries.host_rules,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.text_probabilities,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.loops,
    queries.source_mix,
    queries.packed_pieces,
    queries.token_alignments,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Apply one corpus operator, with its production settings, to a folder of tables."""
    parser = argparse.ArgumentParser(
        prog="python -m wattyard.llm", description=main.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.replace("%", "%%"),
            description=query.__doc__,
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder that holds documents, labels and pages",
        )
        subparser.add_argument(
            "--output", required=True, help="a new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(arguments)
    options.query(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
