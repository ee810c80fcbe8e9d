"""Weighted survey-microdata analytics on Spark.

The package turns person-level survey microdata (one row per person, household
fields repeated on each member, household and person weights) into weighted
estimates per area, state and nation, and writes them as reports and spatial
layers.

Layout:

* ``sources``   declared input schemas and scans (microdata, catalogue, boundaries,
                deliveries, replicate weights) and the validating ingest job.
* ``functions`` column expressions: sentinel recodes, age bands, name cleaning,
                well-known-binary checks.
* ``operators`` DataFrame operators: current rows, first row per key, label
                decoding, weighted counts, means, shares, quantiles, area joins.
* ``plans``     the analyses and data-quality jobs built from the operators.
* ``sinks``     report, bundle, spatial-layer and delimited-text writers.
* ``streaming`` Structured Streaming versions of the reports over deliveries.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
