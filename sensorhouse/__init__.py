"""Load per-minute sensor readings into a warehouse, maintain its integrity and report on it.

``functions`` contains column expressions, ``operators`` reusable DataFrame transformations that
handle skewed keys, ``sources`` all storage I/O, ``plans`` the batch jobs and ``streaming`` the
streaming jobs that read the landing directory. ``sensorhouse.jobs`` is the job registry.
"""
