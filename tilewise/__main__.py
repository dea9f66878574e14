"""Command line: ``python -m tilewise <job> --root DATA --out FOLDER [options]``.

Jobs:

* ``heatmap`` — heatmaps of every algorithm pair on every listed case,
  written as one TSV file set per case and pair under ``OUT/JOB_ID``.
* ``join`` — a spatial join of two algorithms written as TSV records
  (both objects, areas, scores, join tile) to the new folder ``OUT``.
* ``import`` — segmentation documents as catalog text files and, made from
  these, a binary dataset; rejected documents and polygons beside them.
* ``convert`` — the text objects of ``seg_lines`` or ``--catalog`` as a binary
  dataset under ``OUT``, with the rejected lines beside it.
"""

from __future__ import annotations

import argparse
import sys

from tilewise.session import build_session


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="tilewise")
    ap.add_argument("job", choices=["heatmap", "join", "import", "convert"])
    ap.add_argument("--root", required=True, help="folder holding the input tables")
    ap.add_argument("--out", required=True, help="output folder (shared storage on a cluster)")
    ap.add_argument("--algos", default="wshed-v1,unet-v2", help="comma-separated algorithm names")
    ap.add_argument("--cases", default=None, help="comma-separated case ids (default: the case list)")
    ap.add_argument("--metric", default="jaccard", help="jaccard, dice or tile_dice")
    ap.add_argument("--predicate", default="intersects")
    ap.add_argument("--n", type=int, default=32, help="heatmap grid size")
    ap.add_argument("--size", type=int, default=512, help="objects per join tile")
    ap.add_argument("--job-id", default=None)
    ap.add_argument("--catalog", default=None,
                    help="folder of algorithm/case text files to read instead of the seg_lines table (heatmap, convert)")
    ap.add_argument("--force", action="store_true", help="replace the folder of a finished job (heatmap)")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)

    from tilewise.operators import heatmap, join

    # validate names before any work
    heatmap.check_metric(args.metric)
    join.check_predicate(args.predicate)
    if args.n < 2:
        ap.error("--n must be at least 2")
    algos = [a for a in args.algos.split(",") if a]
    spark = build_session(args.master) if args.master else build_session()
    from tilewise.plans import batch, datasets, jobs

    if args.job == "heatmap":
        cases = args.cases.split(",") if args.cases else None
        job_dir = jobs.run_heatmap_batch(spark, args.root, args.out, args.job_id, algos=algos,
                                         case_ids=cases, metric=args.metric,
                                         predicate=args.predicate, n=args.n,
                                         catalog=args.catalog, force=args.force)
        print(job_dir)
    elif args.job == "import":
        datasets.run_catalog_import(spark, args.root, args.out)
        print(args.out)
    elif args.job == "convert":
        datasets.convert_lines(spark, args.root, args.out, args.catalog)
        print(args.out)
    else:
        if len(algos) != 2:
            ap.error("join takes exactly two algorithms")
        pairs = jobs.export_pairs(spark, args.root, algos[0], algos[1], args.predicate, args.size)
        batch.export_lines(pairs).write.text(args.out)
        print(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
