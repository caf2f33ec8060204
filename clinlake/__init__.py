"""clinlake: HL7 CDA clinical documents to analytics tables on Apache Spark.

The library turns a landing area of clinical XML files into a bronze table of
raw text with file lineage, a silver table of parsed document trees with
malformed files set aside, and two fact tables (observations and procedures)
kept current with latest-wins upserts.  Every step is a DataFrame function
usable in batch or in Structured Streaming.
"""

from clinlake.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
