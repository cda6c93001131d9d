"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
All but the last return rows of ``docs``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from offerloom.llm.exact_dedup import drop_exact_duplicates
from offerloom.llm.mixing import mix_sources
from offerloom.llm.near_dedup import drop_near_duplicates
from offerloom.llm.packing import pack_documents
from offerloom.llm.quality import drop_low_quality
from offerloom.llm.queries import SOURCE_WEIGHTS, load_training_vocabulary
from offerloom.session import build_session
from offerloom.sources.store import Store
from offerloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the co-trained quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; repeated documents keep their id."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks of token ids and pack related chunks into sequences."""
    return pack_documents(docs, load_training_vocabulary()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Apply the stages to ``documents`` and return the packed chunks.

    Each stage's output is written as Parquet under its name in ``output_dir`` (by default a new
    directory in ``spark.checkpoint.dir``) and read back by the next stage. A directory holds a
    single run: with ``resume``, an interrupted run continues after its last completed stage.
    Existing output is never overwritten.
    """
    store = Store(spark, output_dir)
    if not resume and any(store.table(name).exists() for name, _ in STAGES):
        raise FileExistsError(
            f"{store.folder} holds an earlier run; resume it or use a new folder"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = store.table(name)
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder that holds documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on with a stopped run"
    )
    args = parser.parse_args(argv)
    spark = build_session("offerloom corpus pipeline")
    try:
        run(spark, args.input, args.output, args.resume)
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    for name, _ in STAGES:
        print(f"{name}: {Store(spark, args.output).read(name).count():,} rows")


if __name__ == "__main__":
    main()
