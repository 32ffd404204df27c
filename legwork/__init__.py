"""Origin-destination (OD) analytics for airline bookings on Apache Spark.

A *leg* is one flight of a booking. The legs of one booking, in order, are its *journey*, and the
journey's first origin and last destination are its *OD*.

``functions``  column expressions: coordinates, distances, dates and labels
``sources``    table schemas, validated reads, writes and restartable versioned tables
``scaling``    size-aware joins, skew-resistant windows and scratch tables
``operators``  DataFrame transformations, from journey endpoints to network analysis
``models``     trained models: distances, demand, cancellations and travel patterns
``jobs``       batch jobs that read and write tables
``streaming``  Structured Streaming jobs
``plans``      predefined queries over a directory of tables
"""

__version__ = "0.1.0"
