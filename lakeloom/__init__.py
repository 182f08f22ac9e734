"""lakeloom: incremental lakehouse analytics for an online marketplace, on Spark.

Daily landing folders are appended to raw (bronze) tables with lineage
stamps, typed and deduplicated by business key into silver tables, and
published as a star schema (gold) that stays correct when data arrives late
or twice. Report queries, declarative data-quality checks and
referentially consistent sampling sit on top. Every operator is a
``DataFrame -> DataFrame`` function; I/O happens only at the edges.
"""

__version__ = "0.1.0"
