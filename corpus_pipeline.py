"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm import stages
from tastegrid.session import build_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("secret_scan", stages.redact_secrets),
    ("sentencepiece", stages.encode_pieces),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on a corpus directory and return the remaining documents with token ids."""
    return stages.run_stages(spark, STAGES, corpus_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
