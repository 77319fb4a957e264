"""Command-line jobs over plain text files.

    python -m quarry.cli word-count <input> <output>
    python -m quarry.cli student-marks <students> <marks> <output>
    python -m quarry.cli co-rated-pairs <ratings> <output>
    python -m quarry.cli shortest-paths <source> <edges> <output> [--cap 5000]

Inputs are files or folders of text files, one record per line. Run with
``spark-submit`` on a cluster (set ``spark.checkpoint.dir`` to shared storage),
or directly with Python for a local session.
"""

from __future__ import annotations

import argparse

from quarry.session import build_session
from quarry.sources.text_files import read_raw_line_files, read_text_lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="job", required=True)
    wc = sub.add_parser("word-count", help="token counts as 'word<TAB>count' lines")
    wc.add_argument("input")
    wc.add_argument("output")
    sm = sub.add_parser("student-marks", help="one merged line per student id")
    sm.add_argument("students")
    sm.add_argument("marks")
    sm.add_argument("output")
    cp = sub.add_parser("co-rated-pairs", help="who rated each pair of items")
    cp.add_argument("ratings")
    cp.add_argument("output")
    uh = sub.add_parser("user-histories", help="one line per user with all ratings")
    uh.add_argument("ratings")
    uh.add_argument("output")
    sp = sub.add_parser("shortest-paths", help="distance and route to every node")
    sp.add_argument("source")
    sp.add_argument("edges")
    sp.add_argument("output")
    sp.add_argument("--cap", type=int, default=5000)
    args = parser.parse_args(argv)

    spark = build_session(f"quarry-{args.job}")
    if args.job == "word-count":
        from quarry.plans.text import word_count_report
        word_count_report(read_text_lines(spark, args.input), args.output)
    elif args.job == "student-marks":
        from quarry.plans.students import student_marks_job
        out = args.output.rstrip("/")
        student_marks_job(spark, read_raw_line_files(spark, args.students),
                          read_raw_line_files(spark, args.marks), f"{out}/report",
                          table_path=f"{out}/merged", quarantine_path=f"{out}/quarantine")
    elif args.job == "co-rated-pairs":
        from quarry.plans.ratings import co_rated_pairs_job
        co_rated_pairs_job(spark, read_raw_line_files(spark, args.ratings), args.output)
    elif args.job == "user-histories":
        from quarry.plans.ratings import user_histories_job
        user_histories_job(spark, read_raw_line_files(spark, args.ratings), args.output)
    else:
        from quarry.plans.graph import shortest_paths_job
        shortest_paths_job(spark, read_raw_line_files(spark, args.edges), args.output,
                           source=args.source, cap=args.cap)


if __name__ == "__main__":
    main()
