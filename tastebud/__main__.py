"""Command line: run a job on an input and write its result.

    python -m tastebud top-product-words --input reviews.parquet --output out/
    spark-submit -m tastebud user-appreciation --input reviews.csv --output out/

``--input`` is the review export as Parquet, or a folder of CSV files with the ten
declared columns in order (``--csv``, and ``--no-header`` if they have no header line);
for ``ingest-csv`` and ``warehouse-affinity`` it is a folder of delivered CSV files. The
result replaces whatever ``--output`` held.
"""

from __future__ import annotations

import argparse
import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastebud.operators.affinity import materialize
from tastebud.plans import affinity, products, quality, synth, users
from tastebud.schema import REVIEW_COLUMNS
from tastebud.session import build_session
from tastebud.sources import catalog, files, writers
from tastebud.sources.tables import exists, read_feed, read_reviews


def _read(spark: SparkSession, path: str, csv: bool, header: bool) -> DataFrame:
    if csv:
        return files.read_review_csv(spark, path, header).select(*REVIEW_COLUMNS)
    return read_reviews(spark, path)


def _delimited(df: DataFrame, out: str) -> None:
    writers.write_delimited(df, out)


def _groups(df: DataFrame, out: str) -> None:
    writers.write_json_lines(df.orderBy("position"), f"{out}/json")
    writers.write_delimited(df.orderBy("position"), f"{out}/text")


def _single_csv(df: DataFrame, out: str) -> None:
    writers.write_single_csv(df, out, ["review_id"])


def _ranked_text(df: DataFrame, out: str) -> None:
    writers.write_delimited(df.orderBy("position").select("user_id", "appreciation"), out)


# Command name -> (job over the review DataFrame, sink).
COMMANDS = {
    "top-product-words": (products.top_product_words, _delimited),
    "top-product-words-nested": (products.top_product_words_nested, _delimited),
    "user-appreciation": (users.user_appreciation, _ranked_text),
    "appreciation-sums": (users.user_appreciation_sums,
                          lambda df, out: df.write.mode("overwrite").parquet(out)),
    "appreciation-lines": (users.appreciation_text_lines,
                           lambda df, out: writers.write_text_lines(df, out)),
    "affinity-pairs": (affinity.affinity_pairs, _delimited),
    "affinity-groups": (affinity.affinity_groups, _groups),
    "clean-reviews": (quality.clean_reviews, _single_csv),
    "scale-up": (synth.scale_up_reviews,
                 lambda df, out: writers.write_delimited(df, out, header=True)),
}


def ingest_csv(spark: SparkSession, folder: str, output: str) -> None:
    """Typed reviews and rejected records from a folder of delivered CSV files,
    written as two Parquet tables beside each other (replacing earlier ones)."""
    from tastebud.sources import delivered

    checked = delivered.checked_records(files.read_delivered_lines(spark, folder))
    checked.select(*delivered.REVIEW_OUTPUT).write.mode("overwrite").parquet(f"{output}/reviews")
    (checked.where("reason IS NOT NULL").select("file_name", "line_no", "reason", "record")
        .write.mode("overwrite").parquet(f"{output}/rejects"))


def merge_feed(spark: SparkSession, feed_path: str, start: str, output: str) -> None:
    """Merge the feed into stored per-user sums.

    ``start`` is what ``appreciation-sums`` wrote or the output of an earlier merge.
    ``output`` gets the new sums (``sums``), the review versions they hold (``counted``)
    and the ranking (``appreciation``). Merging a feed again changes nothing.
    """
    if exists(spark, f"{start}/counted"):
        sums, counted = (spark.read.parquet(f"{start}/{name}") for name in ("sums", "counted"))
    else:
        sums, counted = spark.read.parquet(start), spark.createDataFrame([], users.COUNTED)
    merged = materialize(users.merge_counted(counted, read_feed(spark, feed_path)))
    stored = materialize(users.merge_sums(sums, merged))  # output may be where they came from
    merged.drop("old_user_id", "old_ratio").write.mode("overwrite").parquet(f"{output}/counted")
    stored.write.mode("overwrite").parquet(f"{output}/sums")
    _ranked_text(users.rank_users(users.appreciation_from_sums(stored)), f"{output}/appreciation")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tastebud", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*COMMANDS, "ingest-csv", "merge-feed",
                                                    "unify-reviews", "warehouse-affinity"]))
    parser.add_argument("--input", required=True, help="review export (Parquet or CSV)")
    parser.add_argument("--output", help="output folder (replaced); for clean-reviews, "
                        "defaults to the input name with a _cleaned suffix")
    parser.add_argument("--csv", action="store_true", help="the input is CSV")
    parser.add_argument("--no-header", action="store_true", help="the CSV files have no header line")
    parser.add_argument("--ascending", action="store_true", help="user-appreciation: lowest first")
    parser.add_argument("--feed", help="unify-reviews: the live feed (Parquet)")
    parser.add_argument("--delivered", help="unify-reviews: folder of delivered CSV files")
    parser.add_argument("--tables", default="affinity", help="warehouse-affinity: prefix of the table names")
    parser.add_argument("--drop-tables", action="store_true", help="warehouse-affinity: drop the tables at the end")
    parser.add_argument("--tokenizer", choices=["spaced", "stripped", "raw"], default="spaced",
                        help="text cleaning for the word jobs")
    parser.add_argument("--require-tokens", action="store_true",
                        help="word jobs: drop reviews whose text yields no token")
    parser.add_argument("--sums", help="merge-feed: stored per-user sums, or an earlier merge's output")
    args = parser.parse_args(argv)
    output = args.output
    if output is None:
        if args.job != "clean-reviews":
            parser.error("--output is required")
        output = writers.default_output_name(args.input)
    spark = build_session(f"tastebud-{args.job}")
    if args.job == "ingest-csv":
        ingest_csv(spark, args.input, output)
        return 0
    if args.job == "merge-feed":
        if not args.sums:
            parser.error("--sums is required")
        merge_feed(spark, args.input, args.sums, output)
        return 0
    if args.job == "warehouse-affinity":
        catalog.affinity_run(spark, args.input, args.tables, output, drop=args.drop_tables)
        return 0
    if args.job == "unify-reviews":
        if not (args.feed and args.delivered):
            parser.error("--feed and --delivered are required")
        quality.unify_reviews(read_reviews(spark, args.input), files.read_delivered_lines(spark, args.delivered),
                              read_feed(spark, args.feed), output)
        return 0
    job, sink = COMMANDS[args.job]
    if args.job == "user-appreciation":
        job = partial(job, descending=not args.ascending)
    if args.job.startswith("top-product-words"):
        job = partial(job, tokenizer=args.tokenizer)
        if args.require_tokens and args.job == "top-product-words":
            job = partial(job, require_tokens=True)
    sink(job(_read(spark, args.input, args.csv, not args.no_header)), output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
