"""keytally: frequency tables over folders of delimited text records, on Spark.

The library reads folders of comma-delimited text files the way a line-oriented
batch job reads them (hidden files skipped, compressed files decompressed, every
line kept), builds a composite key from chosen field positions, counts or sums
lines per key and writes ``key<TAB>count`` text in key byte order. Every step is
a DataFrame operation planned by Catalyst; Python only builds plans, except for
two small Arrow-batched helpers (line numbering and invalid-byte counting).

Subpackages:

- ``sources``: text folder reader, result-file reader, table-to-lines rendering.
- ``functions``: column expressions (split, width check, key, weight).
- ``operators``: counting, summing, sorting, top-k, sketches, merges, checks.
- ``sinks``: key TAB count text folders, single sorted files, typed tables.
- ``plans``: the whole jobs, composed from the pieces above.
- ``streaming``: the same jobs kept up to date as files arrive.
"""

from keytally.errors import MalformedResultLineError, OutputExistsError, ShortRecordError

__all__ = ["MalformedResultLineError", "OutputExistsError", "ShortRecordError"]
