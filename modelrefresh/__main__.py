"""Run a scheduled job: ``python -m modelrefresh <job> --root <tables> [options]``.

Submitted with ``spark-submit`` (or run locally), each job reads the tables
under ``--root``, writes its result rows as Parquet to ``--out`` when given,
and exits non-zero with the job's message when it fails:

* ``register``  register a new version of every storage source; prints the version;
* ``plan``      plan retraining for the watched assets;
* ``retrain``   resolve the version (or take ``--version``), plan, train, record;
* ``refresh``   register, then retrain on exactly the registered version;
* ``waves``     judge every retraining wave from the status events.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import datetime, timezone

from modelrefresh.errors import RetrainError
from modelrefresh.plans.settings import (DEFAULT_BINDINGS, DEFAULT_DELAY_S, DEFAULT_TIMEOUT_S,
                                         SCHEDULED_AT)


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="modelrefresh", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=["register", "plan", "retrain", "refresh", "waves"])
    p.add_argument("--root", required=True, help="folder holding the input tables")
    p.add_argument("--out", help="write the result rows here as Parquet")
    p.add_argument("--at", help="run time, ISO 8601 (default: the scheduled time)")
    p.add_argument("--now", action="store_true", help="use the current UTC time as run time")
    p.add_argument("--version", help="data version to retrain on (default: newest common)")
    p.add_argument("--prefix", help="comma-separated model groups to retrain")
    p.add_argument("--bindings", help='watched assets as JSON: [["slot", "azureml:<asset>"], ...]')
    p.add_argument("--timeout", type=int, default=DEFAULT_TIMEOUT_S)
    p.add_argument("--delay", type=int, default=DEFAULT_DELAY_S)
    return p.parse_args(argv)


def run_time(args: argparse.Namespace) -> datetime:
    if args.now:
        return datetime.now(timezone.utc)
    if args.at:
        at = datetime.fromisoformat(args.at)
        return at if at.tzinfo else at.replace(tzinfo=timezone.utc)
    return SCHEDULED_AT


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    from modelrefresh.plans import catalog, monitoring, planning, training
    from modelrefresh.session import build_session

    spark = build_session()
    at = run_time(args)
    bindings = tuple(map(tuple, json.loads(args.bindings))) if args.bindings else DEFAULT_BINDINGS
    try:
        if args.job == "register":
            reg = catalog.register(spark, args.root, at)
            print(reg.version)
            rows = reg.catalog
        elif args.job == "plan":
            version = args.version or catalog.resolve_version(
                spark, catalog.read_catalog(spark, args.root), bindings)
            rows = planning.plan_retraining(spark, args.root, bindings, version, at, args.prefix)
        elif args.job == "retrain":
            result = training.retrain(spark, args.root, bindings, args.version, at,
                                      model_name_prefix=args.prefix)
            rows = result.rows
            if args.out:
                rows.write.mode("errorifexists").parquet(args.out)
                args.out = None
            training.check_retraining(result, args.timeout)
        elif args.job == "refresh":
            result = training.refresh(spark, args.root, at, bindings, args.prefix)
            rows = result.rows
            if args.out:
                rows.write.mode("errorifexists").parquet(args.out)
                args.out = None
            training.check_retraining(result, args.timeout)
        else:
            rows = monitoring.wave_outcomes(spark, args.root, args.timeout, args.delay)
        if args.out:
            rows.write.mode("errorifexists").parquet(args.out)
        else:
            rows.show(20, truncate=False)
    except RetrainError as exc:
        print(str(exc), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
