"""Run a training-data query on a directory of corpus tables and write the result as Parquet."""

import argparse

from tickerlake.llm import (
    language,
    mixing,
    multi_index,
    packing,
    pivot_index,
    simhash,
    site_templates,
    token_counts,
    toxicity,
    warc,
)
from tickerlake.session import build_session

QUERIES = {
    "page-texts": site_templates.page_texts_query,
    "archived-pages": warc.archived_pages_query,
    "toxicity-scores": toxicity.toxicity_scores_query,
    "languages": language.document_languages_query,
    "near-duplicate-documents": simhash.near_duplicate_documents_query,
    "near-duplicate-embeddings": pivot_index.near_duplicate_embeddings_query,
    "nearest-embeddings": multi_index.nearest_embeddings_query,
    "source-mix": mixing.source_mix_query,
    "token-counts": token_counts.token_counts_query,
    "packed-pieces": packing.packed_pieces_query,
}


def main() -> None:
    parser = argparse.ArgumentParser("tickerlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder that holds the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
