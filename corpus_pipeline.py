"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. Every stage but the last preserves its input columns exactly, whatever their names, and
every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muletrace.llm import recipe
from muletrace.llm.decontamination import drop_contaminated
from muletrace.llm.jaccard import drop_near_duplicates
from muletrace.llm.mixing import SourceMixer
from muletrace.llm.resharding import ShardedTable, reshard
from muletrace.queries.runs import get_output_dir
from muletrace.sources.scratch import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and drop the rows it rejects.

    Null and blank texts are dropped. Duplicate rows are kept or dropped together. Without labels, every text
    with at least one word is kept.
    """
    return recipe.train_quality_model(spark, sf_dir).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each group of near-duplicates (80% overlap of five-word shingles).

    Duplicate rows are reduced to one. Null and blank texts never match and are kept. Null IDs sort last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampling produces duplicate rows.

    Null is treated as a separate source. Texts without words do not count toward a target, and a source with
    only such texts is dropped. Duplicate input rows are each sampled the same number of times.
    """
    mixer = SourceMixer(docs)
    return mixer.mix(recipe.build_mix_plan(mixer), recipe.MIX_SHARE)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the rows, rebalance the files into shards of equal byte size, and add ``shard`` and ``slot`` columns.

    Every row gets a slot, including duplicates and rows with nulls. Existing columns with those names are replaced.
    """
    output_dir = get_output_dir(spark, "training_shards")
    docs.write.parquet(f"{output_dir}/unbalanced")
    resharded, _ = reshard(
        ShardedTable.of_files(spark, f"{output_dir}/unbalanced"),
        recipe.NUM_SHARDS,
        output_dir,
    )
    return resharded.rows()


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir), name)
        release(docs)
        docs = stage_output
    return docs
