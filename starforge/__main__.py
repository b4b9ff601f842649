"""Command-line entry for schedulers: run one pipeline and print its load report.

    python -m starforge surrogate-star --csv-dir /data/exports --database football_surrogate
    python -m starforge natural-star   --csv-dir /data/exports --database football_natural
    python -m starforge ingest --archives /landing/football --manifest /warehouse/manifest \
        --stage /warehouse/staged
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starforge")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("surrogate-star", "natural-star"):
        p = sub.add_parser(name)
        p.add_argument("--csv-dir", required=True, help="folder holding the input CSV files")
        p.add_argument("--database", required=True, help="catalog database of the target tables")
    p = sub.add_parser("ingest")
    p.add_argument("--archives", required=True, help="landing folder of zip archives")
    p.add_argument("--manifest", required=True, help="folder of the ingest manifest")
    p.add_argument("--stage", required=True, help="folder of the staged CSV records")
    args = parser.parse_args(argv)

    from starforge.plans import ingest, pipelines
    from starforge.session import get_session

    spark = get_session()
    if args.command == "surrogate-star":
        report = pipelines.surrogate_star_etl_from_csv(spark, args.csv_dir, args.database)
    elif args.command == "natural-star":
        report = pipelines.natural_star_etl_from_csv(spark, args.csv_dir, args.database)
    else:
        report = ingest.ingest_folder(spark, args.archives, args.manifest, args.stage)
    for row in report.collect():
        print("\t".join(str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
