"""Football event analytics and player-style similarity on Apache Spark.

The package turns delivered match events into per-90 player profiles and
finds players with a similar style:

    events -> minutes played -> event classes -> per-90 profiles
      -> principal components and varimax -> Ward clustering -> shortlists

Every operator takes and returns DataFrames, so they compose with
``DataFrame.transform``.  Subpackages:

* ``sources``    - declared schemas, readers, deduplication, ingest and sinks
* ``functions``  - column expressions and vocabularies shared by operators
* ``operators``  - minutes, classification, rates, profiles, components,
                   clustering and data-quality operators
* ``streaming``  - Structured Streaming versions of the incremental jobs
* ``plans``      - named end-to-end queries and jobs of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
