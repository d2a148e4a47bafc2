"""Cluster analysis of labelled images and vectors on Spark.

The package loads scanned handwritten-digit tables (or any labelled vector table),
curates them into one dense table, profiles it, keeps chosen classes, fits K-means
over a range of k without looking at the labels, picks k by silhouette and explains
the clusters through their sizes, class make-up, purity and mean images.

Layout:

* ``sources``   - table readers with declared schemas, sparse-text line parsing
* ``functions`` - column expressions (validation, densifying, label cleaning, time)
* ``operators`` - reusable DataFrame operators (curation, exploration, K-means,
  silhouette, interpretation, duplicates)
* ``plans``     - end-to-end jobs that read tables from a folder and return results
* ``streaming`` - Structured Streaming jobs (upserts, running counts, profiles)
"""

DIM = 784
GRID_WIDTH = 28
