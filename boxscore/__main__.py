"""Command line: run the season job and exit with its status.

    python -m boxscore --feeds /data/feeds --season 2024 [--skip-injuries]
        [--injury-mode insert_new|append] [--work /shared/folder]

Exit status: 0 success, 1 error, 2 missing input, 3 warehouse write error.
The session is taken from ``spark-submit`` when there is one; the work
folder defaults to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from boxscore.plans.season import LoadOptions, season_etl_run
from boxscore.session import apply_job_settings


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="boxscore", description=__doc__.splitlines()[0])
    parser.add_argument("--feeds", required=True, help="folder holding the feed tables")
    parser.add_argument("--season", type=int, default=2025)
    parser.add_argument("--skip-injuries", action="store_true")
    parser.add_argument("--injury-mode", choices=("insert_new", "append"), default="insert_new")
    parser.add_argument("--pipeline-name", default="pbp_load")
    parser.add_argument("--work", default=None, help="folder for landed, transformed and warehouse data")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster shuffle sizing")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = apply_job_settings(SparkSession.builder.appName("boxscore-season").getOrCreate(), args.cluster)
    options = LoadOptions(pipeline_name=args.pipeline_name, injury_mode=args.injury_mode,
                          skip_injuries=args.skip_injuries)
    outcome = season_etl_run(spark, args.feeds, args.season, options=options, work_dir=args.work)
    if outcome.summary is not None:
        outcome.summary.show(truncate=False)
    logging.getLogger("boxscore").info("season %s: %s", args.season, outcome.outcome)
    return outcome.exit_status


if __name__ == "__main__":
    sys.exit(main())
