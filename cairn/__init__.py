"""cairn: analytics jobs for listening logs, retail sales, search logs, text corpora,
wide-column store tables, integer matrices and event streams, written as plain
Spark DataFrame / SQL / Structured Streaming code.

Layout:
    functions/  column expressions shared by the parsers and operators
    sources/    readers with explicit schemas, log-line validation, sinks
    operators/  composable DataFrame -> DataFrame transformations
    streaming/  Structured Streaming jobs and their per-batch state
    plans/      end-to-end jobs: read the raw tables of a folder, run the operators,
                write the outputs, return the result as a DataFrame
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
