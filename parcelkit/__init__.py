"""parcelkit: property-tax intake on Spark.

Turns a parcel listing export and an archive of fetched parcel detail pages into
typed tax records and a reject table with stable reason codes, plus the reports
a data team runs around that job (profiles, fetch coverage, archive merges,
incremental ingestion).

Layout:
    sources/    declared-schema readers and CSV sinks
    functions/  Column-level helpers (id cleaning, label splitting, amounts)
    operators/  DataFrame -> DataFrame building blocks (worklist, HTML tables,
                records, profiles, sampling, slices, archive, reports)
    plans/      whole jobs wired from operators, one function per report
    streaming/  Structured Streaming forms of the job
"""

__version__ = "0.1.0"
