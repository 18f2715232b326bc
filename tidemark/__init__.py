"""tidemark: incremental event pipelines on Spark.

Raw delivery files land in a folder; tidemark ingests each file once with
its lineage, types and deduplicates the new rows, upserts them by key into
a curated table and publishes daily aggregates, keeping progress cursors,
a long-format quality-metric log and table contracts along the way.

Every operator is a DataFrame -> DataFrame function built from Spark's own
expressions, so Catalyst plans, prunes and pushes them down; jobs in
``tidemark.plans`` own the reads and writes.
"""

__version__ = "0.1.0"
