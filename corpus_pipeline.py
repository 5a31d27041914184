"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
Every stage except the last preserves its input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from trackcast.llm.frames import materialize, unused_column_name
from trackcast.llm.mixing import apply_mix
from trackcast.llm.near_duplicates import drop_near_duplicates
from trackcast.llm.packing import assemble_sequences
from trackcast.llm.queries import (
    DECISION_THRESHOLD,
    build_mix_plan,
    pack_documents,
    train_quality_model,
    read_corpus_table,
)
from trackcast.llm.repeats import remove_repeats
from trackcast.llm.stages import Stage, run_stages, stage_report
from trackcast.session import build_session
from trackcast.sources.store import write_table
from trackcast.workspace import delete_intermediates, tidy

# Low enough to catch 50 words of prose, high enough to ignore a line or two of boilerplate.
MIN_REPEAT_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as empty."""
    score_col = unused_column_name(docs)
    scored_df = train_quality_model(docs, sf_dir).score(docs, out=score_col)
    return scored_df.filter(col(score_col) >= DECISION_THRESHOLD).drop(score_col)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping one lowest-ID row each."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and recompute ``n_chars``. Rows left with empty text are kept."""
    return remove_repeats(docs, MIN_REPEAT_BYTES).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit 0, 1 or 2 copies of each document per the mix plan. Null counts as its own source."""
    return apply_mix(docs, build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows into sequences, spacing out upsampled copies. Return pieces and their token IDs."""
    return pack_documents(docs, copies_apart=True)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        output_df = _materialize_stage(stage, docs, sf_dir)
        delete_intermediates(docs)
        docs = output_df
    return docs


def build_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write the training ``sequences`` and a per-stage retention ``report`` to ``output_dir``.

    Stage outputs are also checkpointed under ``output_dir`` so an interrupted run can resume.
    """
    results = run_stages(
        spark, STAGES, sf_dir, f"{output_dir}/stages", further_inputs=["labels"]
    )
    write_table(assemble_sequences(results.pop("packing")), f"{output_dir}/sequences")
    return write_table(stage_report(results), f"{output_dir}/report").orderBy(
        "position"
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder of documents and labels")
    parser.add_argument(
        "output", help="the folder for the results; a stopped run goes on there"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    build_corpus(build_session(args.master), args.data_dir, args.output).show()


@tidy
def _materialize_stage(stage: Stage, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Materialize a stage's output and delete its intermediate tables before the next stage."""
    return materialize(stage(docs.sparkSession, docs, sf_dir))


if __name__ == "__main__":
    main()
