"""crawlink: link values extracted from crawled web adverts to the crawled documents they came from.

The library reads raw extraction feed lines and raw crawl dump lines, decodes both into typed
DataFrames, resolves source names through a catalog, joins the two on (source, crawl) and shapes
each linked row into a URL-keyed JSON record. Everything is expressed with the DataFrame API so
that Catalyst plans the work; Python runs inside tasks only where Spark has no built-in operator
(SequenceFile records, a mergeable heavy-hitter sketch, label propagation over small components).

Sub-packages:

* ``sources``   -- table readers, current-copy selection, catalog checks, SequenceFile input
* ``functions`` -- column expressions: link-key literals, record JSON, hash sampling
* ``operators`` -- DataFrame -> DataFrame steps: decode, resolve, link, shape, profile
* ``sinks``     -- writers for SequenceFile, JSON Lines and TSV outputs, routed by match
* ``plans``     -- whole jobs built from the operators, one function per job
* ``streaming`` -- Structured Streaming versions of the link and the arrival counts
"""

__all__ = ["sources", "functions", "operators", "sinks", "plans", "streaming"]
