"""Turn raw documents into packed training sequences.

Documents whose language can't be told are dropped, one document of each group
of near duplicates stays, passages that occur earlier in the corpus are cut
out, and what is left is tokenised and packed into sequences. Each stage works
on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinio.llm import language_id, packing, repeats, set_join
from opinio.llm.text import read_table
from opinio.session import new_run_folder

#: Name and function of each stage, in order. Functions take the session, the
#: documents so far and the data folder; all but the last return documents.
STAGES = [
    ("language ID", language_id.keep_identified),
    ("near duplicates", set_join.keep_one_of_each_group),
    ("repeated passages", repeats.cut_repeated_passages),
    ("packing", packing.pack_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``.

    Every stage's documents are written to the session's shared folder and
    read again, so a lost executor costs one stage's work at most.
    """
    documents = read_table(spark, data_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/{number}"
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return STAGES[-1][1](spark, documents, data_dir)
