"""Run one corpus job on a directory of tables: `python -m stillwell.llm JOB --data TABLES --result FOLDER`."""

import argparse
from collections.abc import Sequence

from stillwell.llm import queries
from stillwell.session import build_session

JOBS = (
    queries.dedup_word_windows,
    queries.dedup_byte_repeats,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.search_embeddings,
    queries.score_documents,
    queries.scan_secrets,
    queries.mix_sources,
    queries.pack_sequences,
    queries.materialize_training_order,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="stillwell.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("--cores", type=int, help="run locally on this many threads")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--result",
            help="write the returned rows here instead of showing the first few",
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    result_df = options.job(build_session(options.cores), options.data)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
