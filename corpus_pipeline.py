"""The training-corpus pipeline: from raw documents to token ids.

Each stage reads what its predecessor kept, as a table, and all but the last
return the columns of ``documents``:

1. toxic documents go,
2. one document of each group of copies and near copies stays,
3. documents that hold a benchmark item go,
4. personal data is replaced by its kind,
5. texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.bpe import encode, read_definition, tokenizer_file
from reelhouse.llm.decontaminate import leaked_items
from reelhouse.llm.labelled import read_table
from reelhouse.llm.ngram_join import keep_one_of_each
from reelhouse.llm.sanitise import sanitise
from reelhouse.llm.toxicity import learn_toxicity, toxicity_score
from reelhouse.session import new_work_dir

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored as toxic are rejected; the model learns from all labels."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity_score("text", model) < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by similar text, the one with the smallest id stays."""
    return keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item are rejected."""
    return docs.filter(F.size(leaked_items("text", read_table(spark, sf_dir, "benchmark"))) == 0)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Identifiers and the words that reveal them are replaced; no document goes."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    ids = docs.select("doc_id", "lang", "source", encode("text", read_definition(tokenizer_file())).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask_private_data),
    ("BPE encoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written to the shared folder and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
