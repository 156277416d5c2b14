"""Track the quality of master-data entities over time, on Spark.

Landed snapshots of entities (people, organizations, units, products,
locations) are cleaned, modelled as a star schema of facts, dimensions and a
tag bridge, and measured: entity counts by type and tag and property
uniqueness, kept as a keyed daily history. See the README for the jobs.
"""

__version__ = "0.1.0"
