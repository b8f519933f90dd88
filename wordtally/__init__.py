"""wordtally: word-frequency analytics for large text corpora on Apache Spark.

Every operator takes and returns Spark DataFrames, so Catalyst plans the work
and the caller owns the session.  The package layout:

- ``functions``: column expressions (tokenizer, JSON line fields, log lines).
- ``operators``: DataFrame-in, DataFrame-out transformations (counts, top-k,
  profiles, sketches, report checks, job-log analysis, classifier).
- ``sources``: JSON Lines parsing and Parquet sinks, including dated publishing.
- ``plans``: end-to-end jobs and one ready-made query per table question.
- ``streaming``: Structured Streaming versions of the counts and the ingest.
"""

from wordtally.functions.text import DEFAULT_TARGETS, normalize_word, pieces, words

__all__ = ["DEFAULT_TARGETS", "normalize_word", "pieces", "words"]
