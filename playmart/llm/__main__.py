"""Run a corpus job on a data directory and write its report to a new Parquet directory."""

import argparse
from collections.abc import Sequence

from playmart.llm.jobs import JOBS
from playmart.scratch import scratch_scope
from playmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playmart.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("folder")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    with scratch_scope():
        JOBS[args.job](build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
