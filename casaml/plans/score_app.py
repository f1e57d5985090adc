"""Batch scoring as a submitted application.

    spark-submit --py-files casaml.zip casaml/plans/score_app.py <listings parquet> <model folder> <output folder>

Prices every listing with the saved encoder pipeline and regressor and writes ``Id,SalePrice`` as
headered CSV to the output folder (overwriting).
"""

from __future__ import annotations

import sys


def main(argv: list[str]) -> int:
    if len(argv) != 4:
        print(__doc__, file=sys.stderr)
        return 2
    from casaml.plans.modelling import score_job
    from casaml.session import build_session

    listings_path, model_dir, out_dir = argv[1:]
    spark = build_session("casaml-score")
    try:
        score_job(spark, spark.read.parquet(listings_path), model_dir, out_dir)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))
