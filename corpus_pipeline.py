"""Convert raw documents to token files: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``."""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardrisk.llm import stages
from wardrisk.session import build_session

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("near_dedup", stages.keep_one_of_each),
    ("decontamination", stages.keep_uncontaminated),
    ("source_mixing", stages.mix),
    ("token_output", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Filter, deduplicate, decontaminate, mix and tokenize the ``documents`` in the folder ``sf_dir``.

    Returns a manifest with the location, length and checksum of every document in the token files. The files are
    written to ``output_dir``, or by default to a new directory under the cluster's shared directory.
    """
    *selection_stages, (stage_name, tokenize) = STAGES
    return stages.run_stages(
        spark,
        sf_dir,
        [*selection_stages, (stage_name, partial(tokenize, output_dir=output_dir))],
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=run.__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the token files and their manifest"
    )
    args = parser.parse_args()
    manifest_df = run(build_session("corpus pipeline"), args.data_dir, args.output_dir)
    manifest_df.write.parquet(f"{args.output_dir}/manifest")


if __name__ == "__main__":
    main()
