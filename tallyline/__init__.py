"""tallyline: sales and web access-log analytics as Spark DataFrame jobs.

Raw export and log text is parsed into typed tables, and composable operators
compute revenue, counts, rankings and reports over them. Every operator is a
function from DataFrame to DataFrame built from Spark's own expressions, so the
same code runs on a laptop and on a cluster.
"""
