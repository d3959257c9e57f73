"""textsieve: clean and deduplicate crawled web text with Spark DataFrames.

The library turns WET text archives into raw documents, gates and normalizes
them, removes exact duplicates and MinHash near duplicates, writes the kept
documents and an audit of removals, and reports on duplication.  Every step is
a ``DataFrame -> DataFrame`` function, so steps compose with
``DataFrame.transform`` and Catalyst plans the whole chain.
"""

from textsieve.config import COMPAT, SCALE, SCALE_EXACT, DedupProfile

__all__ = ["DedupProfile", "COMPAT", "SCALE", "SCALE_EXACT"]
