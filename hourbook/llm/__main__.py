"""Command-line interface: ``python -m hourbook.llm QUERY SOURCE [--save-to FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from hourbook.llm import queries
from hourbook.session import build_session

QUERIES = (
    queries.archived_pages,
    queries.length_bucket_batches,
    queries.near_duplicate_report,
    queries.nearest_vectors,
    queries.phrase_collocations,
    queries.quality_grades,
    queries.quality_rule_report,
    queries.repeated_line_report,
    queries.section_token_counts,
    queries.source_mix,
    queries.spelling_variant_report,
    queries.text_fingerprints,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="hourbook.llm", description="Run one corpus query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("source", help="the folder with the tables")
        subparser.add_argument("--master", help="where Spark runs, such as local[8]")
        subparser.add_argument(
            "--save-to", help="a new folder for the result, instead of a preview"
        )
    options = parser.parse_args(argv)
    result_df = options.query(build_session(options.master), options.source)
    if options.save_to:
        result_df.write.parquet(options.save_to)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
