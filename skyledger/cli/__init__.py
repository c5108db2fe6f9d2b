"""The ``skyledger`` CLI, with one subcommand per job for a scheduler to call.

Exits with 0 on success, and with 1 if the job raises an exception or a check fails.
"""

import logging
from collections.abc import Sequence

from skyledger.cli.arguments import build_parser
from skyledger.session import build_session
from skyledger.warehouse import Environments

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)

    spark = build_session()
    uses_in_memory_catalog = (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    if uses_in_memory_catalog and options.command != "query":
        log.warning(
            "the session has no metastore, so its tables are forgotten when it ends"
        )
    schemas = Environments(
        spark, options.staging_schema, options.production_schema, options.root
    )
    return options.run(schemas, options) or 0
