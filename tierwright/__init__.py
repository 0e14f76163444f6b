"""tierwright: warehouse loading and checking operators on Spark DataFrames.

Layers (bronze, silver, gold), change data capture, slowly changing dimensions,
data-quality checks and migration reconciliation, written as composable
functions over the DataFrame and Structured Streaming APIs.

Subpackages:

* ``sources``   -- reading and writing tables, files and databases
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- end-to-end jobs over the order warehouse tables
* ``streaming`` -- Structured Streaming jobs for change records and files
"""

__version__ = "0.1.0"
