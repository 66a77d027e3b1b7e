"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains the Parquet tables `documents`, `labels` and `benchmark`. The stages and their settings
are defined in `reelhouse/llm/recipe.py`.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import recipe
from reelhouse.llm.frames import materialise_step
from reelhouse.llm.sharding import write_shards
from reelhouse.llm.tables import read_table
from reelhouse.session import build_session

STAGES = [
    ("quality", recipe.filter_quality),
    ("near_duplicates", recipe.deduplicate),
    ("decontamination", recipe.drop_contaminated),
    ("mixing", recipe.mix),
    ("sharding", recipe.shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training mix with each row's shard and slot, materializing each stage's output as Parquet."""
    documents = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        documents = materialise_step(
            spark, partial(stage, spark, documents, sf_dir), name
        )
    return documents


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Turn a corpus into training shards.")
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.corpus), args.output)


if __name__ == "__main__":
    main()
