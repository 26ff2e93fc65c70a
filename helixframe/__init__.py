"""helixframe: genomics analytics as Spark DataFrame jobs.

Sequencing reads, alignments, variants and single-cell count matrices are
held as long, keyed DataFrames.  Every operator takes DataFrames (or a path)
and returns DataFrames, so a pipeline is one Catalyst plan that Spark splits
into stages at shuffles.

Subpackages:
    functions  column expressions shared by many operators (contig names,
               CIGAR arithmetic, GTF attributes, Phred qualities, hashing)
    sources    readers that turn raw tables into clean, typed inputs
    operators  the analysis steps, grouped by domain
    plans      whole jobs that chain operators and write their outputs
    streaming  incremental ingest and monitoring with Structured Streaming
"""

__version__ = "0.1.0"
