"""Command line: run a job over a tables folder.

    python -m orgpulse report  --tables DIR --out DIR   # batch report + text file
    python -m orgpulse score   --tables DIR --out DIR   # streaming scorer, drain and stop
    python -m orgpulse merge   --tables DIR --out DIR   # merge totals topic, rebuild report

The session's spark.checkpoint.dir (or --out) names where outputs and
streaming checkpoints live; use a folder shared by the cluster.
"""

import argparse

from orgpulse.session import build_session


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="orgpulse")
    ap.add_argument("job", choices=["report", "score", "merge", "archive-report"])
    ap.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    ap.add_argument("--out", required=True, help="output folder (shared storage on a cluster)")
    ap.add_argument("--master", default=None)
    ap.add_argument("--max-per-trigger", type=int, default=None)
    args = ap.parse_args(argv)
    spark = build_session("orgpulse-" + args.job, master=args.master)
    if args.job == "report":
        from orgpulse.plans.reports import sentiment_report
        sentiment_report(spark, args.tables, out_dir=args.out).orderBy("rank").show(20, truncate=False)
    elif args.job == "archive-report":
        from orgpulse.plans.reports import archive_sentiment_report
        archive_sentiment_report(spark, args.tables, out_dir=args.out).orderBy("rank").show(20, truncate=False)
    elif args.job == "score":
        from orgpulse.streaming.scoring import stream_sentiment_scoring
        stream_sentiment_scoring(spark, args.tables, out_dir=args.out,
                                 max_per_trigger=args.max_per_trigger).show(20, truncate=False)
    else:
        from orgpulse.streaming.merge import stream_report
        stream_report(spark, args.tables, out_dir=args.out,
                      max_per_trigger=args.max_per_trigger).orderBy("rank").show(20, truncate=False)


if __name__ == "__main__":
    main()
