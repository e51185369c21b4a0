"""rivulet: river water-quality monitoring analytics on Apache Spark.

The library reads station, parameter and observation tables from three kinds
of publisher, brings them to one schema, vocabulary and set of units, computes
monthly statistics per station, and trims, Box-Cox-transforms and profiles
each parameter's distribution. Every step is a DataFrame -> DataFrame function
so that Catalyst plans the whole chain and the work scales with the cluster.
"""

__version__ = "0.1.0"
