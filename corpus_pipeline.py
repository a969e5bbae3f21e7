"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all documents the stage before it
kept; all but the last return them with their columns unchanged.
"""

from kestrel.llm import decontaminate, exact, language, packing, simhash
from kestrel.llm.queries import default_tokenizer
from kestrel.llm.support import staged
from kestrel.session import configure
from kestrel.sources.tables import read_table


def identify_language(spark, docs, data_dir):
    """Drop documents in which no language can be told."""
    configure(spark)
    return language.drop_undetermined(docs)


def drop_exact_copies(spark, docs, data_dir):
    """Keep one document of every group of equal texts."""
    configure(spark)
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark, docs, data_dir):
    """Keep one document of every group of near-equal texts."""
    configure(spark)
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark, docs, data_dir):
    """Drop documents that hold passages of the benchmark."""
    configure(spark)
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark, docs, data_dir):
    """Tokenise the documents and pack them into training sequences."""
    configure(spark)
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark, data_dir):
    """All stages over the table ``documents``; each result is written to the shared
    folder and read back as the next stage's input."""
    configure(spark)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
