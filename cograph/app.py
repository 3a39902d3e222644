"""Command-line application: one mode per way of running the graph store.

    python -m cograph bulk     --store S --archives GLOB
    python -m cograph lookup   --store S --names FILE_OR_NAME... [--neighbors] [--out PATH]
    python -m cograph persist  --store S --feed DIR --checkpoint C [--lines] [--every SECONDS]
    python -m cograph refresh  --store S --feed DIR --checkpoint C [--sample N] [--every SECONDS]
    python -m cograph memory   --store S --feed DIR --checkpoint C [--sample N] [--every SECONDS]
    python -m cograph labels   --store S --labels PARQUET
    python -m cograph compact  --store S --to NEW_STORE

``bulk`` loads zipped record history; ``lookup`` reports each name's vertex
and degrees, or with ``--neighbors`` its community and neighbours; ``persist``
streams deliveries, or with ``--lines`` text files, into the main tables; ``refresh``
streams them into the sample table and reloads the sample graph; ``memory``
grows an in-memory sample graph; ``labels`` writes detector labels back;
``compact`` rewrites the logs as single batches at a new place, where stopped
streams go on with their old checkpoints.  Stream
modes process what has arrived and stop, unless ``--every`` keeps them running
with that trigger interval.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cograph.operators import lookups
from cograph.plans import batch
from cograph.session import build_session
from cograph.sources.archives import archive_files
from cograph.sources.feed import read_record_stream, read_text_stream
from cograph.sources.store import GraphStore
from cograph.streaming import updates


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cograph", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("mode", choices=["bulk", "lookup", "persist", "refresh", "memory", "labels", "compact"])
    p.add_argument("--store", required=True, help="root folder of the graph store")
    p.add_argument("--archives", help="glob of zip archives (bulk)")
    p.add_argument("--names", nargs="*", default=[], help="names, or a Parquet table with a name column (lookup)")
    p.add_argument("--neighbors", action="store_true", help="report communities and all neighbours (lookup)")
    p.add_argument("--out", help="write the lookup report here instead of printing it")
    p.add_argument("--feed", help="folder where delivery Parquet files land (stream modes)")
    p.add_argument("--lines", action="store_true", help="the feed is text files of record lines (persist)")
    p.add_argument("--checkpoint", help="stream checkpoint folder (stream modes)")
    p.add_argument("--sample", type=int, default=87_500_000, help="sample size in edges (refresh, memory)")
    p.add_argument("--every", type=float, help="keep streaming with this trigger interval in seconds")
    p.add_argument("--files-per-batch", type=int, default=None, help="files per micro-batch (stream modes)")
    p.add_argument("--labels", help="Parquet table of (id, community) labels (labels)")
    p.add_argument("--to", help="target folder (compact)")
    return p


def _trigger(args: argparse.Namespace) -> dict:
    if args.every:
        return {"processingTime": f"{args.every} seconds"}
    return {"availableNow": True}


def _names(spark: SparkSession, values: list[str]):
    if len(values) == 1 and values[0].endswith(".parquet"):
        return spark.read.parquet(values[0]).select("name")
    return spark.createDataFrame([(v,) for v in values], "name string")


def run(spark: SparkSession, argv: list[str]) -> int:
    args = _parser().parse_args(argv)
    store = GraphStore(spark, args.store)
    store.create_tables()
    if args.mode == "bulk":
        bid = batch.bulk_load(store, archive_files(spark, args.archives))
        print(f"loaded batch {bid}")
    elif args.mode == "lookup":
        look_up = lookups.watch_report if args.neighbors else lookups.lookup_session
        report = look_up(_names(spark, args.names), store.log("entities"), store.log("relations"))
        if args.out:
            report.write.mode("overwrite").parquet(args.out)
        else:
            report.show(truncate=False)
    elif args.mode in ("persist", "refresh", "memory"):
        read = read_text_stream if args.lines else read_record_stream
        stream = read(spark, args.feed, args.files_per_batch)
        if args.mode == "persist":
            query = updates.stream_persist(stream, store, args.checkpoint, _trigger(args))
        elif args.mode == "refresh":
            query = updates.StreamRefresh(store, args.sample, args.checkpoint).run(stream, _trigger(args))
        else:
            job = updates.StreamAppend(store, args.sample, args.checkpoint + "_graph")
            query = job.run(stream, args.checkpoint, _trigger(args))
        if args.every:
            query.awaitTermination()
    elif args.mode == "labels":
        bid = batch.persist_communities(store, spark.read.parquet(args.labels))
        print(f"labels written as batch {bid}")
    elif args.mode == "compact":
        store.compact_to(args.to)
        print(f"compacted into {args.to}")
    return 0


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    _parser().parse_args(args)  # reject bad arguments (and answer --help) before starting Spark
    spark = build_session("cograph")
    try:
        return run(spark, args)
    finally:
        spark.stop()
