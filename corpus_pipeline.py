"""From raw documents to a training mix: identify, deduplicate, decontaminate and mix.

Each stage takes the output of the previous stage and returns a DataFrame with the same columns.
Handling of nulls, long texts, ties, duplicates, empty tables and extra columns follows the
underlying operators in `touchline.llm`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.corpus import read_corpus
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.language_id import filter_by_language, train_language_model
from touchline.llm.mixing import standard_mixture
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.scratch import materialize
from touchline.session import build_session
from touchline.sources.tables import write_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language prediction is ambiguous.

    A document in an unlabelled language is kept if it is confidently classified as a labelled one.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return standard_mixture(docs).documents()


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder to write the mix to, as Parquet")
    args = parser.parse_args()
    write_table(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
