"""corpusflow: PySpark jobs for preparing language-model training corpora.

The package is organised by role:

* ``functions``  - Column expressions (text rules, byte ids, array padding, log patterns).
* ``sources``    - readers for crawl tables, JSONL lines and uploaded files; table sinks.
* ``operators``  - DataFrame -> DataFrame building blocks (numbering, feed, tokenising,
                   model application, log analytics, reports).
* ``plans``      - whole jobs over a folder of input tables, one function per job.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
