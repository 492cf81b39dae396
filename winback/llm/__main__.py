"""Apply one operator to a folder of tables: ``python -m winback.llm secrets /data/corpus /data/found``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from winback.llm import queries
from winback.session import build_session

QUERIES = {
    "page-texts": queries.page_texts,
    "quality": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "personal-data": queries.personal_data,
    "secrets": queries.secrets,
    "common-lines": queries.common_lines,
    "repeated-passages": queries.repeated_passages,
    "near-copies": queries.similarity_components,
    "benchmark-hits": queries.benchmark_hits,
    "tokens": queries.bpe_round_trip,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the chosen query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="winback.llm", description="Apply one text operator to a corpus."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "source",
        help="the folder with the documents, labels, benchmark and pages tables",
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
