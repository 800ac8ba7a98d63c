"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that its predecessor kept and returns what it keeps, written as Parquet in the
shared checkpoint folder before the next one reads it: a lost executor costs a part of one stage.

Every stage judges rows, not ids, so rows with a null or repeated id are treated like any other; all columns are kept, and
an empty table gives an empty one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.llm import benchmarks, language, mixing, personal, simhash
from agrolens.llm.staging import numbered, staged


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language can be told. Texts that are null or have no letter go."""
    return language.identify(docs, language.learn(docs)).where("accepted").select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies. Repeated rows are copies too, and so are all texts without words."""
    rows = numbered(docs)
    groups = simhash.near_copies(rows.select("number", "doc.text"), key="number")
    return rows.join(groups.where("number = component_id").select("number"), "number", "left_semi").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no benchmark item; null and empty texts hold none."""
    return benchmarks.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; null texts stay null."""
    return personal.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


#: Documents that are not judged toxic are drawn at this rate at least, however far their kind is over its target.
LEAST_RATE = 0.1


def mixed_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``rate``, how often to draw each document for the mix, and leave out toxic documents and those without words.

    A column of that name that the documents bring along is replaced.
    """
    rows = numbered(docs.drop("rate"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rates = mixing.mix_by_quality(rows.select("number", "doc.doc_id", "doc.text"), labels, least=LEAST_RATE, key="number")
    return rows.join(rates.where("rate > 0").select("number", "rate"), "number").select("doc.*", "rate")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("mixing", mixed_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
