"""Command-line entry point for the corpus queries: ``python -m fleetledger.llm --help``."""

from fleetledger import cli
from fleetledger.llm import queries

OPTIONS = cli.OPTIONS | {
    "tokenizer": dict(
        help="vocabulary file; by default the standard one in the folder $TOKENIZER_DIR"
    ),
    "limit": dict(type=int, help="context length in tokens"),
    "shards": dict(type=int, help="number of shards"),
}

raise SystemExit(cli.main(modules=[queries], known_options=OPTIONS))
