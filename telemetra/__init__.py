"""Spark-native sensor telemetry hub.

Devices publish readings on topics ``<thing uuid>/<sensor id>`` with a JSON
payload ``{"dt": "yyyyMMddHHmmss", "value": ...}``.  This package gates those
deliveries against a device registry, archives them, decodes them into numeric
or text readings and keeps daily, monthly and yearly means per channel, in
batch and as Structured Streaming jobs.

Layout:

* ``sources``   -- explicit-schema readers for landed deliveries and registry tables
* ``functions`` -- column expressions (topic split, payload decode, unit formulas)
* ``operators`` -- DataFrame -> DataFrame building blocks (classify, decode, rollups, checks)
* ``sinks``     -- append-only committed tables used by ingest and the period closes
* ``plans``     -- complete jobs and reports over a folder of tables
* ``streaming`` -- streaming ingest, daily windows and running counts
"""

__version__ = "0.1.0"
