"""docstream: Spark jobs for scanned-document processing.

Documents are rows of DataFrames. The library loads files, reads PDF
properties, splits documents into pages, chooses a recognition language from
file names or character n-grams, runs rendering and text recognition through
pluggable backends, and analyses the step event log. Every function is a plain
``DataFrame -> DataFrame`` or ``Column -> Column`` transformation, so batch and
streaming queries share them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
