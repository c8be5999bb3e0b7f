"""papersift: question answering over a paper corpus, written as Spark jobs.

The library lands raw JSON paper records in a lake, reduces the lake to one
current record per paper, splits abstracts into sentences, keeps sentence
vectors next to them, retrieves the papers whose best sentence is closest to a
question, and assembles contexts, prompts and answers for whole tables of
questions at once.

Layout:

- ``sources``    reading tables, parsing raw JSON lines, writing lake folders
- ``functions``  Column expressions: sentence splitting, tokens, hashing
                 encoder, cosine similarity, report formatting
- ``operators``  DataFrame-to-DataFrame steps: current records, numbering and
                 shards, keyed upserts, exact and approximate vector search,
                 answer assembly, retrieval evaluation
- ``plans``      end-to-end jobs over a folder of tables, each a function of
                 ``(spark, root)`` returning a DataFrame
- ``streaming``  Structured Streaming versions of the landing, preprocessing,
                 embedding and search jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
